"""Link items of two catalogs by the words of their titles, where their ids can't be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.session import reliable_checkpoint


def title_words(title: str | Column) -> Column:
    """The distinct words of a title in lower case, sorted: runs of letters, marks and numbers."""
    words = F.regexp_extract_all(title, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(words, F.lower)))


def _rarest_words(sets: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """(words, word) for the rarest words of each set: sets as alike as ``percent`` share one of them."""
    ranked = (sets.select("words", F.explode("words").alias("word")).join(counts, "word")
              .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("by_count")))
    size = F.size("words")
    kept = size - F.ceil(size * percent / 100).cast("int") + 1
    return ranked.select("words", F.explode(F.slice("by_count", F.lit(1), kept)).alias("w")).select("words", "w.word")


def match_titles(entries: DataFrame, titles: DataFrame, percent: int = 80) -> DataFrame:
    """The most similar of ``titles`` for every distinct (item_id, title) of ``entries`` that has a word.

    Similarity is the share of words that two titles have in common.  Both tables have item_id and
    title, ``titles`` one row per item_id.  Returns (item_id, title, own_title, match_id, match_title,
    similarity): own_title is what ``titles`` calls this id; the match is null below ``percent``.  Ties go
    to the entry's own id, then to the lowest.

    Titles with the same words are compared once, and only those that share a rare word: two sets of
    ``n`` words this alike must have one of their few rarest words in common, so a word that stands in
    every title doesn't bring them all together.
    """
    entries = reliable_checkpoint(entries.select("item_id", "title").distinct()
                                  .withColumn("words", title_words("title")).where(F.size("words") > 0))
    named = reliable_checkpoint(titles.select(F.col("item_id").cast("bigint").alias("item_id"), "title")
                                .withColumn("words", title_words("title")))
    lowest = (named.where(F.size("words") > 0).groupBy("words")
              .agg(F.min(F.struct("item_id", "title")).alias("lowest")))
    wanted = entries.select("words").distinct()
    counts = reliable_checkpoint(wanted.unionByName(lowest.select("words")).select(F.explode("words").alias("word"))
                                 .groupBy("word").agg(F.count("*").alias("n")))
    left = _rarest_words(wanted, counts, percent)
    right = _rarest_words(lowest.select("words"), counts, percent).withColumnRenamed("words", "other")
    a, b = F.size("words"), F.size("other")
    pairs = (left.join(right, "word").where((a * 100 >= b * percent) & (b * 100 >= a * percent))
             .select("words", "other").distinct())
    common = F.size(F.array_intersect("words", "other"))
    alike = (pairs.where(common * 100 >= (a + b - common) * percent)
             .withColumn("similarity", common / (a + b - common))
             .join(lowest.withColumnRenamed("words", "other"), "other")
             .groupBy("words").agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "lowest")).alias("best"))
             .select("words", (-F.col("best.distance")).alias("similarity"), "best.lowest"))
    own = named.select("item_id", F.col("title").alias("own_title"), F.col("words").alias("own_words"))
    shared = F.size(F.array_intersect("words", "own_words"))
    is_own = F.coalesce(shared / F.size(F.array_union("words", "own_words")) == F.col("similarity"), F.lit(False))
    return (entries.join(own, "item_id", "left").join(alike, "words", "left")
            .select("item_id", "title", "own_title",
                    F.when(is_own, F.col("item_id")).otherwise(F.col("lowest.item_id")).alias("match_id"),
                    F.when(is_own, F.col("own_title")).otherwise(F.col("lowest.title")).alias("match_title"),
                    "similarity"))
