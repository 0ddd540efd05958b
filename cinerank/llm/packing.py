"""Pack tokenized documents into training sequences of a fixed capacity, as few as possible.

Only the number of pieces of each length decides how to pack, so the planning works on a histogram
of at most ``capacity`` numbers.  It solves the configuration linear program - how often to use
each combination of lengths - by multiplicative weights: a knapsack dynamic program prices
combinations, lengths that are covered already get cheaper, and the resulting fractional plan is
rounded, with a best fit for what rounding leaves over.  Spark then deals the pieces into the
planned places.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.llm.words import slices
from cinerank.session import reliable_checkpoint

CAPACITY = 4096
END_TOKEN = 1
SHARES = (1.0, 0.9, 0.6, 0.3, 0.0)  # of the fractional plan that rounding tries to keep
FULL = 0.999  # of the capacity, for a combination of the linear program to be used
VOCABULARY = "word_bpe_49k.json"
_CACHE_WORDS = 1_000_000
# str.split() also cuts at these four, which the tokenizer keeps
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordTokenizer:
    """Encode texts with a tokenizer that drops white space, remembering each word's ids.

    Ids are kept as little-endian unsigned 32-bit numbers, in bytes.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        """Add words; plain ones share the ids of their lower-case letters and final mark."""
        parts = {}
        for word in words:
            stem = word[:-1] if word[-1] in ".,;:!?" else word
            if stem and stem.isalpha() and max(stem) < "Ā":
                parts[word] = (stem.lower(), word[len(stem):])
            else:
                parts[word] = (word, "")
        new = [p for p in {p for pair in parts.values() for p in pair if p} if p not in self.known]
        self.known.update(zip(new, self._encode(new)))
        self.known[""] = b""
        self.known.update({w: self.known[a] + self.known[b] for w, (a, b) in parts.items()})

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > _CACHE_WORDS:
            self.known.clear()
        out: list[bytes | None] = [None] * len(texts)
        split = {}
        for i, text in enumerate(texts):
            if _SEPARATORS.search(text):
                out[i] = self._encode([text])[0]
            else:
                split[i] = text.split()
        missing = set().union(*split.values()) - self.known.keys()
        if missing:
            self._learn(missing)
        get = self.known.__getitem__
        for i, words in split.items():
            out[i] = b"".join(map(get, words))
        return out


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, so that its words last over tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                     text_col: str = "text", keep_words: bool = True) -> DataFrame:
    """Rows (``id_col``, piece, start, length, ids_crc32): each text's ids and an end token.

    Only documents of more than ``capacity`` ids are cut, into full pieces and a rest.  A null or
    empty text is its end token alone.  Workers keep the ids of up to a million words for their next
    task, some 200 MB; without ``keep_words`` they free them, for sessions that go on with other work.
    """
    end = np.array([END_TOKEN], "<u4").tobytes()

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_path)
        try:
            for batch in batches:
                texts, ids = [t or "" for t in batch["_text"]], batch["_id"].tolist()
                rows = []
                for low, high in slices(texts):
                    for doc, data in zip(ids[low:high], tokenizer.encode(texts[low:high])):
                        data += end
                        for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                            part = data[at:at + 4 * capacity]
                            rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                yield pd.DataFrame(rows, columns=["_id", "piece", "start", "length", "ids_crc32"])
        finally:
            if not keep_words:
                tokenizer.known.clear()

    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInPandas(encode, "_id long, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("_id", id_col))


def _best_fills(price: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the best total price for every room, and the length to take first."""
    best, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        value = best[room - 1::-1][:room] + price[1:room + 1]
        top = int(value.argmax())
        best[room], take[room] = value[top], top + 1
    return best, take


def solve_configurations(counts: np.ndarray, capacity: int, step: float = 0.25, rounds: int = 150) -> Counter:
    """A fractional cover of ``counts[length]`` pieces by combinations of lengths.

    Returns how often to use each combination (a tuple of lengths, largest first).  Every round
    prices all rooms once and uses each length's best combination that is within 2 % of the
    best of all; prices fall with the part of the demand that is covered.
    """
    use: Counter = Counter()
    lengths = np.flatnonzero(counts)
    covered = np.zeros(capacity + 1)
    need = counts.astype(float)
    for _ in range(rounds):
        open_ = lengths[covered[lengths] < 1]
        if not len(open_):
            break
        price = np.zeros(capacity + 1)
        price[open_] = open_ / capacity * np.exp(-step * covered[open_])
        best, take = _best_fills(price, capacity)
        value = price[open_] + best[capacity - open_]
        for length in open_[value >= 0.98 * value.max()]:
            if covered[length] >= 1:
                continue
            combination, room = [int(length)], capacity - int(length)
            while best[room] > 0:
                taken = int(take[room])
                room -= taken
                if price[taken] > 0:  # others only fill up the room
                    combination.append(taken)
            times = Counter(combination)
            amount = min(step * need[s] / n for s, n in times.items())
            use[tuple(sorted(combination, reverse=True))] += amount
            for s, n in times.items():
                covered[s] += n * amount / need[s]
    return use


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> Counter:
    """How many sequences to fill with each combination of lengths, using every piece once.

    The fractional plan is rounded down from several shares of itself, with a best fit for the
    rest, and the rounding with the fewest sequences counts.  Small corpora, whose fractions are
    mostly below one, take little of the plan; large ones nearly all.
    """
    use = solve_configurations(np.where(np.arange(len(counts)) < capacity, counts, 0), capacity)
    return min((_rounded(use, share, counts, capacity) for share in SHARES), key=lambda plan: sum(plan.values()))


def _rounded(use: Counter, share: float, counts: np.ndarray, capacity: int) -> Counter:
    left = counts.astype(np.int64).copy()
    plan: Counter = Counter()
    if left[capacity]:
        plan[(capacity,)] = int(left[capacity])
        left[capacity] = 0
    for combination, amount in sorted(use.items(), key=lambda x: (-x[1], x[0])):
        if sum(combination) < FULL * capacity:
            continue  # demand left at the end of the program; the best fit below wastes less
        times = Counter(combination)
        n = min(int(share * amount), *(int(left[s]) // k for s, k in times.items()))
        if n > 0:
            plan[combination] += n
            for s, k in times.items():
                left[s] -= n * k
    rooms: dict[int, Counter] = {}
    for combination, n in plan.items():
        rooms.setdefault(capacity - sum(combination), Counter())[combination] += n
    for length in np.flatnonzero(left)[::-1].tolist():
        _best_fit(rooms, length, int(left[length]), capacity)
    out: Counter = Counter()
    for held in rooms.values():
        out.update(held)
    return out


def _best_fit(rooms: dict[int, Counter], length: int, n: int, capacity: int) -> None:
    """Put ``n`` pieces where they leave the least room; sequences alike are moved together."""
    while n:
        room = min((r for r, held in rooms.items() if r >= length and held), default=None)
        if room is None:
            each = capacity // length
            full, rest = divmod(n, each)
            for size, times in ((each, full), (rest, 1)):
                if size and times:
                    rooms.setdefault(capacity - size * length, Counter())[(length,) * size] += times
            return
        combination, have = rooms[room].popitem()
        moved = min(n, have)
        if have > moved:
            rooms[room][combination] = have - moved
        rooms.setdefault(room - length, Counter())[(*combination, length)] += moved
        n -= moved


def _places(plan: Counter, capacity: int) -> tuple[np.ndarray, ...]:
    """For runs of equal pieces: key (length and first rank), first rank, first sequence, offset."""
    given = np.zeros(capacity + 1, np.int64)
    rows, sequence = [], 0
    for combination, n in sorted(plan.items()):
        offset = 0
        for length in combination:
            rows.append((length, given[length], sequence, offset))
            given[length] += n
            offset += length
        sequence += n
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return (table[:, 0] << 48) + table[:, 1], table[:, 1], table[:, 2], table[:, 3]


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with sequence_id and offset; offsets leave no gap within a sequence.

    Lengths are from 1 to ``capacity``.  Pieces of a length are numbered within salted groups, so
    a very common length is no single task's work; the driver sees one number per length.
    """
    pieces = reliable_checkpoint(pieces)
    salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(id_col, "piece"), F.lit(salts)))
    groups = reliable_checkpoint(salted.groupBy("length", "_salt").agg(F.count("*").alias("_n")))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in groups.groupBy("length").agg(F.sum("_n")).collect():
        counts[length] = n
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity), capacity))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n")
    ranked = (salted.join(groups.select("length", "_salt", before.alias("_before")), ["length", "_salt"])
              .withColumn("_rank", F.col("_before") - 1 + F.row_number().over(
                  Window.partitionBy("length", "_salt").orderBy(id_col, "piece")))
              .select(*pieces.columns, "_rank"))

    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, first, sequence, offset = places.value
        for batch in batches:
            rank = batch.pop("_rank").to_numpy()
            at = np.searchsorted(key, (batch["length"].to_numpy() << 48) + rank, side="right") - 1
            yield batch.assign(sequence_id=sequence[at] + rank - first[at], offset=offset[at])

    fields = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return ranked.mapInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, keep_words: bool = True) -> DataFrame:
    """Tokenize and pack ``docs``; the vocabulary folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_sequences(tokenized_pieces(docs, os.path.join(folder, VOCABULARY), keep_words=keep_words))


def packed_corpus(spark: SparkSession, base: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{base}/documents.parquet"))
