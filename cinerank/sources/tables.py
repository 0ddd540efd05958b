"""Typed access to the site's tables stored as Parquet.

Every table has a declared schema; columns are bound by name, so a reordered or widened
file still reads the same way and only the named columns reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CATALOG_FIELDS = [
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("director", T.StringType()),
    T.StructField("lead_actors", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("picture", T.StringType()),
]

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    # the rating corpus and the site's stored personal ratings share one layout
    "user_ratings": RATINGS,
    "personal_ratings": RATINGS,
    "title_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "catalog_entries": T.StructType([T.StructField("item_id", T.LongType())] + _CATALOG_FIELDS),
    "listing_feed": T.StructType(
        [T.StructField("listing_id", T.LongType()), T.StructField("item_id", T.LongType())]
        + _CATALOG_FIELDS + [T.StructField("created_at", T.TimestampType())]),
    "accounts": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("status", T.IntegerType()),
    ]),
    "rating_forms": T.StructType([
        T.StructField("submission_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_ids", T.ArrayType(T.LongType())),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "rec_results": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("score", T.FloatType()),
        T.StructField("title", T.StringType()),
    ]),
    "status_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("changed_at", T.TimestampType()),
    ]),
    "catalog_edits": T.StructType(
        [T.StructField("edit_id", T.LongType()), T.StructField("action", T.StringType()),
         T.StructField("item_id", T.LongType())]
        + _CATALOG_FIELDS + [T.StructField("edited_at", T.TimestampType())]),
    "signups": T.StructType([
        T.StructField("signup_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("signed_up_at", T.TimestampType()),
    ]),
    "login_attempts": T.StructType([
        T.StructField("attempt_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("attempted_at", T.TimestampType()),
    ]),
}

CATALOG_COLUMNS = ["item_id", "title", "release_date", "director", "lead_actors", "description",
                   "picture"]
LISTING_COLUMNS = ["listing_id"] + CATALOG_COLUMNS + ["created_at"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, base).user_ratings``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
