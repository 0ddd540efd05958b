"""Quality rules for documents, as a cascade that runs the most telling rule for its cost first.

Every document gets a few counts and a basic test on its length and its repeated passages.  Those that
pass go through the rules, and the first rule that rejects one ends its checks.  A bounded sample tells
how many documents each rule rejects and how long it takes; rules are then ordered by rejections for
each second, counting only documents that the rules before them let pass.  The order changes the
running time and the reason given, never which documents are kept.  Only DataFrame functions run.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8  # words of a passage whose repeats count
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of words in repeated passages
#: Documents that costs and rejections are measured on; they only set the order of the rules.
SAMPLE_ROWS = 1000

#: When a rule rejects a document, in terms of ``text`` and the counts of :func:`text_counts`.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND n_dup_lines > 0.3 * (regexp_count(text, '\\n') + 1)",
    "few_letters": r"regexp_count(text, '(?<![^\\x20\\x09-\\x0D])[^\\p{L}\\x20\\x09-\\x0D]+(?![^\\x20\\x09-\\x0D])') > 0.2 * n_words",
    "capitals": r"2 * length(regexp_replace(text, '\\P{Lu}+', '')) > word_chars",
    "bullets": r"regexp_count(text, '(?m)^[\\x20\\x09]*[-*\\u2022]') > 0.9 * (regexp_count(text, '\\n') + 1)",
    "cut_lines": r"regexp_count(text, '(?m)(\\.\\.\\.|\\u2026)[\\x20\\x09]*$') > 0.3 * (regexp_count(text, '\\n') + 1)",
    "placeholder": "contains(lower(text), 'lorem ipsum')",
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _covered(sorted_windows: Column) -> Column:
    """Words inside windows that have an equal one, from all windows in order of their hash."""
    def repeated(window: Column, i: Column) -> Column:
        return ((window["h"] == F.get(sorted_windows, i + 1)["h"])
                | (window["h"] == F.get(sorted_windows, i - 1)["h"]))

    places = F.sort_array(F.transform(F.filter(sorted_windows, lambda w, i: F.coalesce(repeated(w, i), F.lit(False))),
                                      lambda w: w["at"]))
    # each window adds the words up to the next one, at most its own length
    return _let(places, lambda at: F.aggregate(
        F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, n: total + n))


def repeated_words(words: Column) -> Column:
    """How many words lie in ``WINDOW``-word passages that the text holds twice or more."""
    def joined(hashes: Column, gap: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + gap)))

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(placed, _covered))

    # hashes of one word, then of two, four and eight in a row
    runs = F.transform(words, lambda w: F.xxhash64(w))
    eight = _let(runs, lambda one: _let(joined(one, 1), lambda two: _let(joined(two, 2), lambda four: joined(four, 4))))
    return F.when(F.size(words) > WINDOW, _let(
        F.slice(eight, F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(0))), count)).otherwise(0)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``text`` (never null), n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    A null text counts as empty: it has no words, and every count is zero.
    """
    text = F.coalesce(text_col, F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.withColumn("text", text).withColumn("_words", F.array_remove(F.split("text", SPACE), ""))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long"))
            .withColumn("n_dup_lines", _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumn("n_repeat_words", repeated_words(F.col("_words")).cast("long"))
            .drop("_words"))


def best_order(patterns: dict[int, int], costs: list[float]) -> list[int]:
    """Rules by rejections for their cost, each among what the rules before it let pass.

    ``patterns`` counts documents by the set of rules that reject them, as bits.
    """
    left, order, rest = dict(patterns), [], list(range(len(costs)))
    while rest:
        def gain(rule: int) -> float:
            return sum(n for bits, n in left.items() if bits >> rule & 1) / max(costs[rule], 1e-9)
        best = max(rest, key=lambda rule: (gain(rule), -costs[rule], -rule))
        order.append(best)
        rest.remove(best)
        left = {bits: n for bits, n in left.items() if not bits >> best & 1}
    return order


def measured_order(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """Names of the rules in the order to run them, from a small table that fits in memory."""
    names = list(rules)
    sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bits = sum((F.when(F.expr(rules[name]), 1 << i).otherwise(0) for i, name in enumerate(names)), F.lit(0))
        patterns = {r["bits"]: r["count"] for r in sample.groupBy(bits.alias("bits")).count().toLocalIterator()}
        costs = []
        for name in names:
            taken = []
            for _ in range(2):  # the first run also compiles
                start = time.perf_counter()
                sample.agg(F.count_if(F.expr(rules[name]))).first()
                taken.append(time.perf_counter() - start)
            costs.append(min(taken))
    finally:
        sample.unpersist()
    return [names[i] for i in best_order(patterns, costs)]


def apply_quality_rules(docs: DataFrame, rules: dict[str, str] = RULES, text_col: str = "text",
                        id_col: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: ``id_col``, the counts, base_failed, kept, rejected_by.

    ``base_failed`` marks texts of fewer than ``LEAST_WORDS`` words, null and empty ones among them, or
    with more than ``MOST_REPEATED`` percent of their words in repeated passages.  ``rejected_by`` is
    the first rule, in measured order, that rejects the document.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))

    def counted(rows: DataFrame) -> DataFrame:
        return (text_counts(rows.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")))
                .withColumn("base_failed", failed))

    share = min(1.0, 2 * sample_rows / max(docs.count(), 1))
    order = measured_order(counted(docs.sample(share, seed=1).limit(sample_rows)).where("NOT base_failed"), rules)
    reason = F.when(F.col("base_failed"), F.lit(None))
    for name in order:  # a later condition is only looked at when the earlier ones don't hold
        reason = reason.when(F.expr(rules[name]), F.lit(name))
    return (counted(docs).withColumn("rejected_by", reason.cast("string"))
            .select(F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"), "rejected_by"))


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """The counts of every document and whether the rules keep it."""
    return apply_quality_rules(spark.read.parquet(f"{base}/documents.parquet")).drop("rejected_by")
