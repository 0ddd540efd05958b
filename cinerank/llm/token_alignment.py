"""How two tokenizers cut the same texts, and which of their tokens stand for one another.

Both encode a text with a space in front.  Where tokens of both end at the same byte, a group ends; a
token of one and a token of the other are linked where they share a byte.  Over the whole corpus each
pair of linked ids is counted once for every document that holds it:

1. Documents are encoded once and stored with their linked pairs.
2. Tasks sort these pair-document records into runs, in which equal pairs are one entry with a number of
   documents.  Runs are cut by first id into partitions and compressed, so they are small next to the
   records.  A heap merges the runs of a partition into counts in order of the first id, which shows the
   highest count of each.
3. Counts flow back to the documents.  The pairs that more than a fixed share of all records belong to
   are few whatever the corpus, and go to every task.  The rest is rare, and is joined.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.words import slices
from cinerank.session import reliable_checkpoint, shared_dir

RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How the byte-level vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No token of either vocabulary reaches over a space that follows a letter or sign.
_CUT = re.compile(r"(?<=\S) (?=[\s\S])")
_PART = 1 << 20  # characters cut at once
_KNOWN_WORDS, _KNOWN_CHARS = 400_000, 1 << 25
_ID_BITS = 21
RUN_RECORDS = 8_000_000
PARTITIONS = 64
FREQUENT_PAIRS = 1 << 19


class _Codes(dict):
    """Numbers words in the order they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


class Aligner:
    """Tokens, groups and links of words, each worked out once."""

    def __init__(self, ranks_path: str, model_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.first_bytes[rank] = token
        self.second_bytes = [
            bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else
            b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]
        self.sizes = [np.array([len(b) for b in table]) for table in (self.first_bytes, self.second_bytes)]
        self.numbers = max(map(len, self.sizes))
        self.written = [f"{i}{sign}" for sign in ",|;" for i in range(self.numbers)]
        self.written_sizes = np.array([len(w) for w in self.written])
        self.forget()

    def forget(self) -> None:
        self.codes, self.chars = _Codes(), 0
        self.groups: list[str] = []  # of each word, as written in the digest
        self.facts = np.zeros((0, 5), np.int64)  # tokens of either side, groups, links, 1 if bytes differ
        self.link_from = np.zeros(0, np.int64)
        self.links = np.zeros(0, np.int64)

    def learn(self) -> None:
        """Align the words that were numbered since the last call."""
        words = list(islice(self.codes, len(self.groups), None))
        if not words:
            return
        self.chars += sum(map(len, words))
        a, b = [self.first.encode_ordinary(" " + w) for w in words], self.second.encode(words, num_threads=1)
        facts = np.zeros((len(words), 5), np.int64)
        for i, word in enumerate(words):
            plain = (" " + word).encode()
            if not (b"".join(map(self.first_bytes.__getitem__, a[i])) == plain
                    == b"".join(map(self.second_bytes.__getitem__, b[i]))):
                a[i], b[i], facts[i, 4] = [], [], 1
        facts[:, 0], facts[:, 1] = list(map(len, a)), list(map(len, b))
        ids = [np.fromiter((i for w in side for i in w), np.int64) for side in (a, b)]
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
        word_ends = np.cumsum(np.bincount(np.repeat(np.arange(len(words)), facts[:, 0]), self.sizes[0][ids[0]],
                                          len(words)).astype(np.int64))
        cuts, common = np.union1d(*ends), np.intersect1d(*ends, assume_unique=True)
        links = (ids[0][np.searchsorted(ends[0], cuts)] << _ID_BITS) | ids[1][np.searchsorted(ends[1], cuts)]
        for column, places in ((2, common), (3, cuts)):
            facts[:, column] = np.diff(np.searchsorted(places, word_ends, "right"), prepend=0)
        self.link_from = np.append(self.link_from, len(self.links) + np.cumsum(facts[:, 3]) - facts[:, 3])
        self.links = np.append(self.links, links)
        self.facts = np.concatenate([self.facts, facts])
        self.groups += self._write(ids, [np.searchsorted(common, e) for e in ends], len(common),
                                   np.cumsum(facts[:, 0] + facts[:, 1]))

    def _write(self, ids: list[np.ndarray], group: list[np.ndarray], n: int, word_ends: np.ndarray) -> list[str]:
        """``a1,a2|b1;`` for the groups of each word."""
        before = [np.searchsorted(g, np.arange(n + 1)) for g in group]
        at = [np.arange(len(ids[0])) + before[1][group[0]], np.arange(len(ids[1])) + before[0][group[1] + 1]]
        tokens = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for side in (0, 1):
            last = np.diff(group[side], append=n) > 0
            tokens[at[side]] = ids[side] + np.where(last, side + 1, 0) * self.numbers
        text = "".join(map(self.written.__getitem__, tokens.tolist()))
        ends = np.append(0, np.cumsum(self.written_sizes[tokens]))[word_ends].tolist()
        return [text[low:high] for low, high in zip([0, *ends], ends)]

    def encode(self, texts: list[str | None]) -> dict[str, np.ndarray | list]:
        """Digests of some texts, and their linked pairs with how often each is linked."""
        if len(self.codes) > _KNOWN_WORDS or self.chars > _KNOWN_CHARS:
            self.forget()
        codes = []
        for text in texts:
            parts, at = [np.zeros(0, np.int64)], 0
            while text and at < len(text):
                cut = _CUT.search(text, at + _PART)
                end = cut.start() if cut else len(text)
                parts.append(np.fromiter(map(self.codes.__getitem__, _CUT.split(text[at:end])), np.int64))
                at = end + 1
            codes.append(np.concatenate(parts))
        self.learn()
        rows = []
        for i, words in enumerate(codes):
            facts = self.facts[words].sum(axis=0)
            if facts[4] or not len(words):
                rows.append((0, 0, 0, 0, ""))
                codes[i] = words[:0]
                continue
            digest = hashlib.sha256()
            for low in range(0, len(words), 100_000):
                part = "".join([self.groups[c] for c in words[low:low + 100_000].tolist()])
                digest.update((part[:-1] if low + 100_000 >= len(words) else part).encode())
            rows.append((*facts[:4].tolist(), digest.hexdigest()))
        # every word of a document once, then every pair of a document once
        text = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
        keys, times = np.unique((text << 32) | np.concatenate([*codes, np.zeros(0, np.int64)]), return_counts=True)
        word = keys & 0xFFFFFFFF
        n = self.facts[word, 3]
        places = np.arange(n.sum()) + np.repeat(self.link_from[word] - np.cumsum(n) + n, n)
        pairs = (np.repeat(keys >> 32, n) << 2 * _ID_BITS) | self.links[places]
        order = np.argsort(pairs, kind="stable")
        pairs, times = pairs[order], np.repeat(times, n)[order]
        new = np.flatnonzero(np.diff(pairs, prepend=-1))
        held = pairs[new]
        return {"rows": rows, "pairs": held & ((1 << 2 * _ID_BITS) - 1),
                "times": np.add.reduceat(times, new) if len(new) else times,
                "first": np.searchsorted(held >> 2 * _ID_BITS, np.arange(len(texts) + 1))}


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(ranks_path: str, model_path: str) -> Aligner:
    """The aligner of this Python process."""
    key = ranks_path, model_path
    if key not in _aligners:
        _aligners[key] = Aligner(*key)
    return _aligners[key]


def pack_run(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(
        np.diff(pairs, prepend=0).tobytes() + counts.astype(np.int64).tobytes())


def read_run(run: bytes) -> Iterator[tuple[int, int]]:
    """(pair, documents) of a run in order, unpacked a little at a time."""
    numbers = np.frombuffer(zstandard.ZstdDecompressor().decompress(run), np.int64)
    pairs, counts = np.cumsum(numbers[:len(numbers) // 2]), numbers[len(numbers) // 2:]
    for low in range(0, len(pairs), 4096):
        yield from zip(pairs[low:low + 4096].tolist(), counts[low:low + 4096].tolist())


def merge_runs(runs: Iterable[bytes]) -> pd.DataFrame:
    """Counts of all pairs in some runs, and which are the highest of their first id."""
    pairs, counts = [], []
    for pair, n in heapq.merge(*map(read_run, runs), key=itemgetter(0)):
        if pairs and pairs[-1] == pair:
            counts[-1] += n
        else:
            pairs.append(pair)
            counts.append(n)
    pair, n = np.array(pairs, np.int64), np.array(counts, np.int64)
    new = np.flatnonzero(np.diff(pair >> _ID_BITS, prepend=-1))
    most = np.repeat(np.maximum.reduceat(n, new) if len(new) else n, np.diff(new, append=len(n)))
    return pd.DataFrame({"pair": pair, "n": n, "best": n == most})


def _pair_counts(encoded: DataFrame) -> DataFrame:
    """(pair, n, best) of every pair: documents that hold it, and if no other of its first id has more."""
    partitions = max(PARTITIONS, int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def spill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs(held: list[np.ndarray]) -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(held), return_counts=True)
            part = (pairs >> _ID_BITS) % partitions
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(partitions + 1))
            full = [i for i in range(partitions) if cuts[i] < cuts[i + 1]]
            packed = [pack_run(pairs[o], counts[o]) for o in (order[cuts[i]:cuts[i + 1]] for i in full)]
            return pa.RecordBatch.from_pydict({"part": pa.array(full, pa.int32()), "run": pa.array(packed, pa.binary())})

        held, n = [], 0
        for batch in batches:
            held.append(batch.column(0).flatten().to_numpy())
            n += len(held[-1])
            if n >= RUN_RECORDS:
                yield runs(held)
                held, n = [], 0
        if n:
            yield runs(held)

    return (encoded.select("pairs").mapInArrow(spill, "part int, run binary").groupBy("part")
            .applyInPandas(lambda rows: merge_runs(rows["run"]), "pair long, n long, best boolean"))


def align_tokens(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``n_best`` counts the links whose pair is in as many documents as any pair of its first id;
    ``count_sum`` adds up these numbers of documents over all links.  Null and empty texts, and those
    that the tokens don't give back byte for byte, have no tokens: all is 0, and the digest empty.
    Each row counts as a document of its own, repeated ones too.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    facts = ["n_a", "n_b", "n_groups", "n_links"]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(ranks_path, model_path)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for low, high in slices(texts):
                got = own.encode(texts[low:high])
                first = pa.array(got["first"], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(low, high - low) for i in (0, 1)),
                     *(pa.array([row[i] for row in got["rows"]], pa.int64()) for i in range(4)),
                     pa.array([row[4] for row in got["rows"]], pa.string()),
                     pa.ListArray.from_arrays(first, pa.array(got["pairs"], pa.int64())),
                     pa.ListArray.from_arrays(first, pa.array(got["times"], pa.int64()))],
                    ["row", "_id", *facts, "groups_sha256", "pairs", "times"])

    path = f"{shared_dir(spark)}/aligned-{uuid.uuid4().hex}"
    (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
     .mapInArrow(encode, f"row long, _id {id_type}, n_a long, n_b long, n_groups long, n_links long, "
                         "groups_sha256 string, pairs array<long>, times array<long>")
     .write.option("compression", "zstd").parquet(path))
    encoded = spark.read.parquet(path)
    counts = reliable_checkpoint(_pair_counts(encoded))
    records = counts.agg(F.sum("n")).first()[0] or 0
    # at most FREQUENT_PAIRS pairs can each hold this share of all records
    frequent = counts.where(F.col("n") >= max(1, -(-records // FREQUENT_PAIRS))).orderBy("pair").toPandas()
    known, n, best = (frequent[c].to_numpy() for c in ("pair", "n", "best"))

    def add_frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.diff(batch.column(1).offsets.to_numpy())
            pairs, times = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            row = np.repeat(np.arange(batch.num_rows), size)
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            rare = np.flatnonzero(~found)
            first = pa.array(np.searchsorted(row[rare], np.arange(batch.num_rows + 1)), pa.int32())
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            for total, value in zip(sums, (best, n)):
                np.add.at(total, row[found], times[found] * value[at[found]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, sums), pa.ListArray.from_arrays(first, pa.array(pairs[rare])),
                 pa.ListArray.from_arrays(first, pa.array(times[rare]))], ["row", "n_best", "count_sum", "pairs", "times"])

    shares = reliable_checkpoint(encoded.select("row", "pairs", "times").mapInArrow(
        add_frequent, "row long, n_best long, count_sum long, pairs array<long>, times array<long>"))
    rare = (shares.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("held"))
            .select("row", F.col("held.pairs").alias("pair"), F.col("held.times").alias("times"))
            .join(counts, "pair")
            .select("row", (F.col("times") * F.col("best").cast("long")).alias("n_best"),
                    (F.col("times") * F.col("n")).alias("count_sum")))
    sums = (shares.select("row", "n_best", "count_sum").unionByName(rare)
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (encoded.join(sums, "row")
            .select(F.col("_id").alias(id_col), *facts, "n_best", "count_sum", "groups_sha256"))


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and how usual their matches are."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{base}/documents.parquet"), os.path.join(folder, RANKS),
                        os.path.join(folder, PIECES))
