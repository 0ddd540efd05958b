"""Passages that repeat across the corpus, removed by hashing runs of consecutive sentences.

A sentence ends at ``.``, ``!``, ``?`` (closing quotes and brackets included) or a line break.
Sentences of over ``LONG_SENTENCE`` words are also cut after words chosen by their own hash, so a
repeated passage is cut alike wherever it stands.  With every sentence starts one span and one ends: the
shortest run of at least ``min_sentences`` sentences and ``min_words`` words.  So each sentence of a
repeated run that is this long is covered, up to the last.

Passages that start or end inside sentences, or have none, are found by spans of ``RUN_WORDS`` words:
of every ``RUN_WINDOW`` neighbouring ones, the one with the smallest hash.  Any two equal runs of
``RUN_WORDS + RUN_WINDOW - 1`` (50) words share such a span, whatever surrounds them.

Spans are compared over the whole corpus without regard to A-Z case and kinds of white space.  Of
equal spans the one with the smallest (id, place) is the first; words covered by any other are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.keyfilter import BITS, bitmap_bytes, key_bitmap, members, split_by_ids
from cinerank.llm.words import RunHashes, Words, bound_batches, slices, split_words
from cinerank.session import reliable_checkpoint

MIN_WORDS = 25
MIN_SENTENCES = 3
LONG_SENTENCE = 16
RUN_WORDS = 43
RUN_WINDOW = 8
_CUT = np.uint64(7)  # one word in eight ends a piece of a long sentence
_COUNTED = np.int64((1 << 40) - 1)  # bits of a span's hash that the first scan counts
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?"]] = True
_CLOSING = np.zeros(256, bool)
_CLOSING[[ord(c) for c in "\"')]}"]] = True


def sentence_ends(words: Words) -> np.ndarray:
    """Positions just after the last word of every sentence (or piece of a long one)."""
    n = len(words.start)
    if not n:
        return np.zeros(0, np.int64)
    last = words.end - 1
    for _ in range(2):
        last = np.where(_CLOSING[words.buffer[last]] & (last > words.start), last - 1, last)
    breaks = np.concatenate([[0], np.cumsum((words.buffer == 10) | (words.buffer == 13))])
    following = np.append(words.start[1:], len(words.buffer))
    stop = _STOP[words.buffer[last]] | (breaks[following] > breaks[words.end])
    stop[words.first[1:][words.first[1:] > 0] - 1] = True
    ends = np.flatnonzero(stop) + 1
    sizes = np.diff(ends, prepend=0)
    long = np.repeat(sizes > LONG_SENTENCE, sizes)
    return np.flatnonzero(stop | (long & ((words.hashes >> np.uint64(40)) & _CUT == 0))) + 1


def word_runs(words: Words, hashes: RunHashes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the runs of ``size`` words that are smallest in some window of neighbours."""
    start = np.arange(max(len(words.start) - size + 1, 0))
    text_end = np.repeat(words.first[1:], np.diff(words.first))[:len(start)]
    whole = start + size <= text_end
    most = np.uint64(2**64 - 1)
    found = np.where(whole, hashes(start, start + size), most)
    # runs across two texts count as largest; there are more of them in a row than a window holds
    least = np.pad(found, RUN_WINDOW - 1, constant_values=most)
    n = len(found) + RUN_WINDOW - 1
    least = np.minimum.reduce([least[i:i + n] for i in range(RUN_WINDOW)])
    picked = whole & (found == np.maximum.reduce([least[i:i + len(found)] for i in range(RUN_WINDOW)]))
    return start[picked], found[picked]


def spans(words: Words, min_sentences: int, min_words: int) -> tuple[np.ndarray, ...]:
    """Text index, first word, word after the last, and hash of every span."""
    ends = sentence_ends(words)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    text = np.searchsorted(words.first, starts, side="right") - 1
    i = np.arange(len(ends))
    last = np.maximum(i + min_sentences - 1, np.searchsorted(ends, starts + min_words))
    whole = (last < len(ends)) & (text[np.minimum(last, len(ends) - 1)] == text) if len(ends) else i.astype(bool)
    begin = np.minimum(i - min_sentences + 1, np.searchsorted(starts, ends - min_words, side="right") - 1)
    back = (begin >= 0) & (text[np.maximum(begin, 0)] == text)
    back[back] = last[begin[back]] != i[back]  # otherwise the span that starts there is the same
    start = np.concatenate([starts[i[whole]], starts[begin[back]]])
    end = np.concatenate([ends[last[whole]], ends[back]])
    whole = np.concatenate([i[whole], i[back]])
    hashes, size = RunHashes(words.hashes), max(RUN_WORDS, min_words)
    run, run_hash = word_runs(words, hashes, size)
    return (np.concatenate([text[whole], np.searchsorted(words.first, run, side="right") - 1]),
            np.concatenate([start, run]), np.concatenate([end, run + size]),
            np.concatenate([hashes(start, end), run_hash]).view(np.int64))


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS,
                          repeats_col: str = "repeats") -> DataFrame:
    """``docs`` with ``text_col`` cut, and a struct column ``repeats_col`` that says what was cut.

    It has n_sentences, n_removed (whole sentences), and removed: the removed character ranges of the
    old text as (start, end), which may be parts of sentences.  A text keeps its exact characters outside
    them; null and empty texts stay as they are.  Ids are unique integers.  ``ValueError`` if ``docs`` has
    a column called ``repeats_col``.

    The first scan counts span hashes, shortened as they take most of its shuffle; the second emits
    only spans whose hash may repeat, as a fixed-size bitmap tells, and an exact aggregate finds each one's first place.  A passage in a
    third of all documents is one row per task in both aggregates, and its join is split by
    adaptive execution.
    """
    if repeats_col.lower() in [name.lower() for name in docs.columns]:
        raise ValueError(f"there is a column {repeats_col!r} already; choose another repeats_col")
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))

    def hashes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch["_text"].tolist()
            for low, high in slices(rows):
                found, n = np.unique(spans(split_words(rows[low:high]), min_sentences, min_words)[3] & _COUNTED,
                                     return_counts=True)
                yield pd.DataFrame({"span": found, "n": n})

    repeated = (texts.mapInPandas(hashes, "span long, n long")
                .groupBy("span").agg(F.sum("n").alias("n")).where("n > 1"))
    bitmap = texts.sparkSession.sparkContext.broadcast(bitmap_bytes(key_bitmap(repeated, "span")))

    def places(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Spans that may repeat; a place is the first word in its upper half and the word after the last in its lower."""
        for batch in batches:
            rows, ids = batch["_text"].tolist(), batch["_id"].to_numpy()
            for low, high in slices(rows):
                words = split_words(rows[low:high])
                text, start, end, span = spans(words, min_sentences, min_words)
                maybe = members(span, bitmap.value, BITS)
                text = text[maybe]
                start, end = start[maybe] - words.first[text], end[maybe] - words.first[text]
                yield pd.DataFrame({"_id": ids[low:high][text], "place": start << 32 | end, "span": span[maybe]})

    found = reliable_checkpoint(texts.mapInPandas(places, "_id long, place long, span long"))
    firsts = reliable_checkpoint(
        found.groupBy("span").agg(F.min(F.struct("_id", "place")).alias("at"), F.count("*").alias("n"))
        .where("n > 1").select("span", F.col("at._id").alias("at_id"), F.col("at.place").alias("at_place")))
    covered = reliable_checkpoint(
        found.join(firsts, "span").where("_id != at_id OR place != at_place")
        .groupBy(F.col("_id").alias("_covered"))
        .agg(F.array_sort(F.collect_set("place")).alias("_cover")))
    maybe, rest = split_by_ids(docs, id_col, covered)
    joined = (maybe.join(covered, F.col(id_col) == F.col("_covered"), "left").drop("_covered")
              .unionByName(rest, allowMissingColumns=True))

    @F.pandas_udf("text string, n_sentences long, n_removed long, removed array<struct<start: int, end: int>>")
    def cut_texts(texts: pd.Series, covers: pd.Series) -> pd.DataFrame:
        covers = [None if c is None else [{"start": p >> 32, "end": p & 0xFFFFFFFF} for p in c.tolist()] for c in covers]
        rows = [cut_text(text, cover) for text, cover in zip(texts, covers)]
        rows = [row if row[3] else (None, *row[1:]) for row in rows]  # texts that stay whole need not come back
        return pd.DataFrame(rows, columns=["text", "n_sentences", "n_removed", "removed"])

    cut = joined.withColumn("_cut", cut_texts(F.col(text_col), F.col("_cover")))
    whole = F.size("_cut.removed") == 0
    return (cut.withColumn(text_col, F.when(whole, F.col(text_col)).otherwise(F.col("_cut.text")))
            .withColumn(repeats_col, F.col("_cut").dropFields("text")).drop("_cut", "_cover"))


def cut_text(text: str | None, cover: list[dict] | None) -> tuple[str | None, int, int, list[dict]]:
    """Remove the covered runs of words, each with the white space that follows it."""
    words = split_words([text])
    ends = sentence_ends(words)
    if cover is None or not len(cover):
        return text, len(ends), 0, []
    gone = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(gone, [c["start"] for c in cover], 1)
    np.add.at(gone, [c["end"] for c in cover], -1)
    gone = np.cumsum(gone)[:-1] > 0
    edge = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
    raw, kept, ranges, at, chars = words.buffer[:-1].tobytes(), [], [], 0, 0
    for first, after in zip(edge[::2], edge[1::2]):
        low = int(words.start[first])
        high = int(words.start[after]) if after < len(words.start) else len(raw)
        kept.append(raw[at:low].decode())
        begin = chars + len(kept[-1])
        chars = begin + len(raw[low:high].decode())
        ranges.append({"start": begin, "end": chars})
        at = high
    kept.append(raw[at:].decode())
    left = np.add.reduceat(~gone, np.concatenate([[0], ends[:-1]]), dtype=np.int64)
    return "".join(kept), len(ends), int((left == 0).sum()), ranges


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Per document: sentences in all and removed, the removed ranges, and a digest of the rest."""
    cut = remove_repeated_spans(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "repeats.*", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
