"""Phrases whose words stand together far more often than chance would put them.

Texts are cut into pieces at punctuation and line ends, and pieces into words.  Prefix polynomials give
every run of words a 64-bit fingerprint, so no phrase is written out to be counted:

1. Words are counted first, then runs of two words whose words are both frequent, and so on, as no run is
   more frequent than its parts.  A bitmap of frequent fingerprints keeps all other runs out of the shuffle.
2. For frequent fingerprints, tasks then send a document that holds them, and the smallest and largest of
   a second fingerprint.  Where these two differ, different phrases share a fingerprint, and the phrases
   themselves are counted.
3. Only frequent phrases are read from the documents that their fingerprints point to.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.keyfilter import bitmap_bytes, flag_members, key_bitmap, members
from cinerank.llm.words import RunHashes, mix, slices
from cinerank.session import reliable_checkpoint

LONGEST = 5
LEAST_COUNT = 100
LISTED = 2000
NO_LANGUAGE = "und"

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP = _SEPARATOR.copy()
_GAP[list(b" \t")] = True
_NEXT_GAP = re.compile(rb"[ \t.,;:!?\n\x0b\x0c\r]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_OTHER = mix(np.arange(1, 257, dtype=np.uint64))  # values of bytes in the second fingerprint
_BYTES, _WORDS = 1 << 20, 1 << 20  # worked on at once
_SLICE = 1 << 22
_HELD = 1 << 19  # rows that a task merges before they leave it


@dataclass
class _Words:
    """Words of some texts in order, each with its two fingerprints."""

    data: bytes
    text: np.ndarray  # that it belongs to
    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: tuple[np.ndarray, np.ndarray]

    def phrase(self, word: int, size: int) -> str:
        return " ".join(bytes(_LOWER[np.frombuffer(self.data[a:b], np.uint8)]).decode("utf-8", "replace")
                        for a, b in zip(self.start[word:word + size], self.end[word:word + size]))


def _split(texts: list[str | None]) -> _Words:
    data = [(t or "").encode() for t in texts]
    begin = np.cumsum([0, *(len(d) + 1 for d in data)])
    data = b"\n".join([*data, b""])
    parts, at, pieces = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2], 0, 0
    while at < len(data):
        cut = _NEXT_GAP.search(data, at + _BYTES)
        stop = cut.end() if cut else len(data)
        values = np.frombuffer(data, np.uint8, stop - at, at)
        gap = _GAP[values]
        before = np.append(True, gap[:-1])
        start, end = np.flatnonzero(~gap & before), np.flatnonzero(gap & ~before)
        separators = np.flatnonzero(_SEPARATOR[values])
        lower = _LOWER[values]
        parts.append([start + at, end + at, np.searchsorted(separators, start) + pieces,
                      RunHashes(lower)(start, end), RunHashes(_OTHER[lower])(start, end)])
        at, pieces = stop, pieces + len(separators)
    start, end, piece, first, second = map(np.concatenate, zip(*parts))
    return _Words(data, np.searchsorted(begin, start, "right") - 1, piece, start, end, (first, second))


def _runs(words: _Words, size: int, languages: np.ndarray, bits: int,
          maybe: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """First word, fingerprint and second fingerprint of runs of words inside pieces, some at a time.

    With ``maybe``, only runs whose two parts, one word shorter, pass that test.
    """
    mask = np.uint64((1 << bits) - 1)
    for low in range(0, len(words.start), _WORDS):
        high = min(low + _WORDS + size - 1, len(words.start))
        at = np.arange(high - low - size + 1)
        first, second = (RunHashes(h[low:high]) for h in words.hashes)
        language, piece = languages[words.text[low:high]], words.piece[low:high]

        def fingerprint(start: np.ndarray, length: int) -> np.ndarray:
            return mix(first(start, start + length) ^ language[start]) & mask

        keep = piece[at] == piece[at + size - 1]
        if maybe is not None and len(at):
            known = maybe(fingerprint(np.arange(len(at) + 1), size - 1))
            keep &= known[:-1] & known[1:]
        at = at[keep]
        yield at + low, fingerprint(at, size), second(at, at + size) ^ language[at]


def _hashed(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Texts with a language, a fingerprint of the language, and one of both that points to the document."""
    return (docs.select(F.coalesce(text_col, F.lit("")).alias("_text"),
                        F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
            .withColumn("_lang", F.xxhash64("lang")).withColumn("_doc", F.xxhash64("_text", "lang")))


def _batches(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[_Words, pd.DataFrame, np.ndarray]]:
    for batch in batches:
        texts = batch["_text"].tolist()
        for low, high in slices(texts, _SLICE):
            part = batch.iloc[low:high]
            yield _split(texts[low:high]), part, part["_lang"].to_numpy().view(np.uint64)


def _bitmap(keys: DataFrame, share: int = 32) -> Callable[[np.ndarray], np.ndarray]:
    """A test whether fingerprints may be among ``keys``, of at most 32 MB whatever their number.

    Of other fingerprints, about one in ``share`` passes, or more where the keys are very many.
    """
    bits = 1 << min(28, max(20, (share * keys.count()).bit_length()))
    bitmap = bitmap_bytes(key_bitmap(keys, "fingerprint", bits), bits)
    return lambda found: members(found, bitmap, bits)


def _frequent_runs(texts: DataFrame, size: int, least: int, bits: int, shorter: DataFrame | None) -> DataFrame:
    """Fingerprints of runs of ``size`` words that occur ``least`` times or more."""
    maybe = None if shorter is None else _bitmap(shorter)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, _, languages in _batches(batches):
            for _, key, _ in _runs(words, size, languages, bits, maybe):
                key, n = np.unique(key, return_counts=True)
                yield pd.DataFrame({"fingerprint": key.view(np.int64), "n": n})

    return reliable_checkpoint(texts.select("_text", "_lang").mapInPandas(count, "fingerprint long, n long")
                               .groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                               .select("fingerprint"))


def _pointers(texts: DataFrame, frequent: DataFrame, least: int, bits: int) -> DataFrame:
    """Frequent fingerprints with count, a document that holds them, and the second fingerprint's range."""
    maybe = _bitmap(frequent, 256)

    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        """One row for each size and fingerprint."""
        size, key, n, low, high, doc = map(np.concatenate, zip(*parts))
        order = np.lexsort((key, size))
        size, key = size[order], key[order]
        new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (size[1:] != size[:-1])))
        return (size[new], key[new], np.add.reduceat(n[order], new), np.minimum.reduceat(low[order], new),
                np.maximum.reduceat(high[order], new), np.minimum.reduceat(doc[order], new))

    def point(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["size", "fingerprint", "n", "low", "high", "doc"]
        parts, held = [], 0  # a task's texts share most frequent runs, so they are merged before they leave it
        for words, part, languages in _batches(batches):
            docs = part["_doc"].to_numpy()
            for size in range(1, LONGEST + 1):
                for at, key, check in _runs(words, size, languages, bits):
                    keep = np.flatnonzero(maybe(key))
                    if not len(keep):
                        continue
                    keep = keep[np.argsort(key[keep])]
                    key, check, doc = key[keep], check[keep].view(np.int64), docs[words.text[at[keep]]]
                    new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
                    parts.append((np.full(len(new), size, np.int32), key[new].view(np.int64),
                                  np.diff(new, append=len(key)), np.minimum.reduceat(check, new),
                                  np.maximum.reduceat(check, new), np.minimum.reduceat(doc, new)))
                    held += len(new)
            if held > _HELD:
                parts = [merged(parts)]
                held = len(parts[0][0])
                if held > _HELD // 2:
                    yield pd.DataFrame(dict(zip(names, parts[0])))
                    parts, held = [], 0
        if parts:
            yield pd.DataFrame(dict(zip(names, merged(parts))))

    return reliable_checkpoint(
        texts.select("_text", "_lang", "_doc")
        .mapInPandas(point, "size int, fingerprint long, n long, low long, high long, doc long")
        .groupBy("size", "fingerprint").agg(F.sum("n").alias("n"), F.min("low").alias("low"),
                                            F.max("high").alias("high"), F.min("doc").alias("doc"))
        .where(F.col("n") >= least))


def _written(texts: DataFrame, runs: DataFrame, bits: int) -> DataFrame:
    """(lang, phrase, a) of runs whose fingerprint stands for one phrase."""
    wanted = runs.groupBy("doc").agg(F.collect_list("fingerprint").alias("wanted"))

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, part, languages in _batches(batches):
            asked = part["wanted"].tolist()
            of = np.repeat(np.arange(len(asked), dtype=np.uint64), list(map(len, asked)))
            asked = mix(np.concatenate(asked).astype(np.int64).view(np.uint64)) ^ of
            for size in range(1, LONGEST + 1):
                for at, key, check in _runs(words, size, languages, bits):
                    found = np.flatnonzero(np.isin(mix(key) ^ words.text[at].astype(np.uint64), asked))
                    rows = pd.DataFrame({"size": size, "fingerprint": key[found].view(np.int64),
                                         "low": check[found].view(np.int64), "at": at[found]})
                    rows = rows.drop_duplicates(["fingerprint", "low"])
                    if len(rows):
                        yield rows.assign(phrase=[words.phrase(w, size) for w in rows.pop("at")])

    keyed = runs.select("doc").distinct()
    # copies of one text are read once
    held = (flag_members(texts, "_doc", key_bitmap(keyed, "doc"), "_maybe").where("_maybe").drop("_maybe").distinct()
            .join(wanted, F.col("_doc") == F.col("doc")))
    languages = held.select("doc", "lang").distinct()
    phrases = held.select("_text", "_lang", "wanted").mapInPandas(write, "size int, fingerprint long, low long, phrase string").distinct()
    # the second fingerprint tells the counted phrase from a rare one that shares the first
    return (phrases.join(runs, ["size", "fingerprint", "low"]).join(languages, "doc")
            .select("lang", "phrase", "size", F.col("n").alias("a")))


def _recounted(texts: DataFrame, mixed: DataFrame, least: int, bits: int) -> DataFrame:
    """(lang, phrase, a) of frequent phrases whose fingerprint others share, counted as they are written."""
    maybe = _bitmap(mixed)

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, part, languages in _batches(batches):
            lang = part["lang"].tolist()
            for size in range(1, LONGEST + 1):
                for at, key, _ in _runs(words, size, languages, bits):
                    keep = np.flatnonzero(maybe(key))
                    if not len(keep):
                        continue
                    rows = pd.DataFrame({"lang": [lang[t] for t in words.text[at[keep]]], "size": size,
                                         "fingerprint": key[keep].view(np.int64),
                                         "phrase": [words.phrase(w, size) for w in at[keep]]})
                    yield rows.groupby(list(rows.columns)).size().reset_index(name="n")

    return (texts.select("_text", "_lang", "lang")
            .mapInPandas(write, "lang string, size int, fingerprint long, phrase string, n long")
            .groupBy("lang", "size", "fingerprint", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
            .join(mixed.select("size", "fingerprint"), ["size", "fingerprint"], "left_semi")
            .select("lang", "phrase", "size", "a"))


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT,
                     bits: int = 64) -> DataFrame:
    """(lang, phrase, size, a): every phrase of up to ``LONGEST`` words with ``least`` occurrences or more.

    ``bits`` is the length of fingerprints; shorter ones only mean more phrases to count as written.
    """
    texts = _hashed(docs, text_col, lang_col)
    levels = [_frequent_runs(texts, 1, least, bits, None)]
    for size in range(2, LONGEST + 1):
        levels.append(_frequent_runs(texts, size, least, bits, levels[-1]))
    runs = _pointers(texts, reduce(DataFrame.unionByName, levels), least, bits)
    plain, mixed = runs.where("low = high"), runs.where("low != high")
    found = _written(texts, plain, bits)
    if not mixed.isEmpty():
        found = found.unionByName(_recounted(texts, mixed, least, bits))
    return reliable_checkpoint(found)


def _part(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def score() -> Column:
    """1000 * a * n / (l * r), rounded down, without the limits of 64-bit products."""
    return F.expr("(CAST(1000 AS DECIMAL(4, 0)) * (CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(16, 0))))"
                  " div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(18, 0)))")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT,
                 listed: int = LISTED, bits: int = 64) -> DataFrame:
    """The best ``listed`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of the cut that explains it best, and ``n`` all
    words of the language.  ``score`` is 1000 * a * n / (l * r), rounded down.  A phrase that only occurs
    inside a longer one is left out.  A null text is empty; a null language is ``und``.
    """
    known = frequent_phrases(docs, text_col, lang_col, least, bits)
    phrases = known.where("size > 1").withColumn("words", F.split("phrase", " "))
    lengths = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.size(F.array_remove(
        F.split(F.coalesce(text_col, F.lit("")), r"[\x20\x09.,;:!?\x0A-\x0D]+"), "")).cast("long").alias("n"))
    totals = lengths.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = known.select("lang", "phrase", "a")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("left", _part(F.col("words"), F.lit(1), F.col("k")))
            .withColumn("right", _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")))
            .join(counts.withColumnsRenamed({"phrase": "left", "a": "l"}), ["lang", "left"])
            .join(counts.withColumnsRenamed({"phrase": "right", "a": "r"}), ["lang", "right"])
            .join(totals, "lang")
            .withColumn("score", score()))
    scored = (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    inner = (phrases.where("size > 2").withColumn("inner_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner_size") + 1)))
             .groupBy("lang", _part(F.col("words"), F.col("at"), F.col("inner_size")).alias("phrase"))
             .agg(F.max("a").alias("around")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("around IS NULL OR around < a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases that mark each language of the corpus."""
    return collocations(spark.read.parquet(f"{base}/documents.parquet"))
