"""Prepare a text corpus for training: filter, deduplicate three ways, and pack.

``STAGES`` lists (name, function) pairs.  Each function takes (spark, docs, folder of the tables)
and gets all that the stage before it kept; all but the last return the columns of ``documents``.
``run`` writes each stage's result as Parquet in the shared folder and reads it for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.exact_dedup import exact_duplicates
from cinerank.llm.jaccard_join import near_duplicates
from cinerank.llm.keyfilter import without_ids
from cinerank.llm.packing import pack_documents
from cinerank.llm.span_dedup import remove_repeated_spans
from cinerank.llm.toxicity import fit_toxicity, held_out, without_toxic
from cinerank.llm.words import bound_batches
from cinerank.session import reliable_checkpoint, shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that the toxicity model, fitted on the labelled ones, rejects."""
    bound_batches(spark)
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out("doc_id", 5, 0))
    return without_toxic(docs, fit_toxicity(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of texts that are equal up to white space, keep the smallest doc_id."""
    return without_ids(docs, "doc_id", reliable_checkpoint(exact_duplicates(docs).where("NOT kept").select("doc_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near copies, keep the smallest doc_id."""
    bound_batches(spark)
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return without_ids(docs, "doc_id", reliable_checkpoint(copies))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; a document that is all repeats stays, empty."""
    cut = remove_repeated_spans(docs, repeats_col="_cut_here")
    changed = F.size("_cut_here.removed") > 0
    return (cut.withColumn("n_chars", F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    bound_batches(spark)
    return pack_documents(docs, keep_words=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("passage dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply every stage to ``documents``; returns the packed pieces."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
