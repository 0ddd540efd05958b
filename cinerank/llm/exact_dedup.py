"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts are equal when they are identical after every run of ASCII white space becomes one space;
a null text counts as empty.  The row with the smallest id of each group stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.keyfilter import flag_members, key_bitmap
from cinerank.session import reliable_checkpoint

# runs that one space would change; a lone space already is what it becomes
_CHANGING_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def single_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CHANGING_SPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 256, digest_all: bool = False) -> DataFrame:
    """One row per document: ``id_col``, keep_id, group_size, kept, text_sha256.

    The first scan takes each text's length and the hash of its first ``prefix_chars``
    characters and counts rows per (length, prefix hash).  The second hashes whole texts, but
    only where that pair repeats; the others are unique and keep a null text_sha256 unless
    ``digest_all`` asks for every digest.  Texts themselves are never shuffled, and a group of
    any size is one row after the map-side aggregate.

    Ids must be unique and not null.  An empty table gives no rows.
    """
    texts = (docs.select(F.col(id_col).alias("_id"), single_spaced(F.col(text_col)).alias("_text"))
             .withColumn("_key", F.xxhash64(F.octet_length("_text"),
                                            F.xxhash64(F.substring("_text", 1, prefix_chars)))))
    repeated = texts.groupBy("_key").count().where("count > 1")
    flagged = flag_members(texts, "_key", key_bitmap(repeated, "_key"), "_candidate")
    wanted = F.lit(True) if digest_all else F.col("_candidate")
    digests = reliable_checkpoint(
        flagged.select("_id", "_candidate", F.when(wanted, F.sha2("_text", 256)).alias("_sha")))
    groups = reliable_checkpoint(
        digests.where("_candidate").groupBy("_sha")
        .agg(F.min("_id").alias("_keep"), F.count("*").alias("_size")).where("_size > 1"))
    # rows that are alone skip the join, so a null digest can't gather them in one task
    joined = (digests.where("_candidate").join(groups, "_sha", "left")
              .select("_id", "_sha", "_keep", "_size")
              .unionByName(digests.where("NOT _candidate").select("_id", "_sha"), allowMissingColumns=True))
    keep = F.coalesce("_keep", "_id")
    return joined.select(F.col("_id").alias(id_col), keep.alias("keep_id"),
                         F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
                         (keep == F.col("_id")).alias("kept"), F.col("_sha").alias("text_sha256"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the document that stands for its exact copies."""
    return exact_duplicates(spark.read.parquet(f"{base}/documents.parquet"), digest_all=True)


DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""
