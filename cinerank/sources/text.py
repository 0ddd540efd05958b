"""Delimited text at the file boundaries: ``::``-separated ratings and results.

Inside the library everything is typed DataFrames; text appears only when reading or writing
files.  Numbers are written in the shortest decimal that reads back to the same value
('4.0', '3.5', 'NaN'), and rows with a missing field are refused rather than written with a
shifted or empty field.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions.columns import number_text, trimmed
from cinerank.sources.tables import RATINGS

SEP = "::"


def read_rating_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read headerless ``user::item::rating::ts`` files with a fixed schema.

    No quoting is recognised, and any malformed number fails the whole read instead of yielding
    rows, whichever columns are asked for.
    """
    schema = T.StructType([*RATINGS.fields, T.StructField("_malformed", T.StringType())])
    rows = spark.read.csv(path, schema=schema, sep=SEP, quote="", header=False, mode="PERMISSIVE",
                          nanValue="NaN", enforceSchema=True, columnNameOfCorruptRecord="_malformed")
    # the message names all columns, so none is left out of the parsing that finds the fault
    fault = F.concat_ws(" ", F.lit("malformed rating line:"), "_malformed", F.lit("read as"),
                        *[F.col(f.name).cast("string") for f in RATINGS.fields])
    return rows.where(F.when(F.col("_malformed").isNull(), True).otherwise(F.raise_error(fault).cast("boolean"))).drop("_malformed")


class Lines(NamedTuple):
    lines: DataFrame     # one column, ``line``
    refused: DataFrame   # the input rows that had a null field


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def format_lines(df: DataFrame, cols: list[str], sep: str = SEP) -> Lines:
    """Render rows as delimited lines; rows with any null field are refused, not written."""
    bad = _any_null(cols)
    text = F.concat_ws(sep, *[number_text(c) if not isinstance(df.schema[c].dataType, T.StringType)
                              else F.col(c) for c in cols])
    return Lines(df.where(~bad).select(text.alias("line")), df.where(bad))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a ``line`` column as text files."""
    lines.select("line").write.mode(mode).text(path)


def parse_rating_strings(lines: DataFrame, col: str = "line") -> DataFrame:
    """Delimited personal-rating strings to (user_id, item_id, rating); later fields ignored.

    Casts are strict, so a malformed number fails the job.
    """
    f = F.split(F.col(col), SEP, -1)
    return lines.select(f[0].cast("bigint").alias("user_id"), f[1].cast("bigint").alias("item_id"),
                        f[2].cast("double").alias("rating"))


def parse_recommendation_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Four-field result lines with stray spaces to (user_id, item_id, score float, title).

    The line is split into at most four fields, so a title may itself contain ``::``.
    """
    f = F.split(F.col(col), SEP, 4)
    return lines.select(trimmed(f[0]).cast("bigint").alias("user_id"),
                        trimmed(f[1]).cast("bigint").alias("item_id"),
                        trimmed(f[2]).cast("float").alias("score"),
                        trimmed(f[3]).alias("title"))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly inside ``folder`` (no subfolders, no hidden or marker files)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith((".", "_")):
            out.append(status.getPath().toString())
    return sorted(out)


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _loaded_names(spark: SparkSession, table: str) -> set[str]:
    """Names of the source files whose ratings ``table`` holds, from the record kept beside its data.

    The record says which names each data file holds.  Only data files that it lacks are scanned,
    then added to it, so it is complete again after a run that ended between the two writes.
    """
    if not _exists(spark, f"{table}/_SUCCESS"):
        return set()
    record = f"{table}/_loaded/names"  # Spark skips folders with an underscore when it reads the table
    schema = "data_file string, file_name string"
    known = []
    if _exists(spark, f"{record}/_SUCCESS"):
        known = spark.read.schema(schema).parquet(record).collect()
    covered = {row["data_file"] for row in known}
    fresh = [p for p in list_files(spark, table) if p.rsplit("/", 1)[-1] not in covered]
    if fresh:
        found = (spark.read.schema("file_name string").parquet(*fresh)
                 .select(F.col("_metadata.file_name").alias("data_file"), "file_name").distinct().collect())
        if found:
            spark.createDataFrame(found, schema).coalesce(1).write.mode("append").parquet(record)
        known += found
    return {row["file_name"] for row in known}


def ingest_folder(spark: SparkSession, src: str, dest: str) -> int:
    """Append the ratings of files in ``src`` not loaded before to the Parquet table ``dest``.

    Each row records its ``file_name``, and the names already loaded are those the table holds,
    so a write that failed half-way leaves its files to be loaded by the next run.  They are also
    kept in a small record inside ``dest``, so a run without new files reads no ratings.  A file
    without ratings is looked at again each time and adds nothing.  A file name is loaded once; a
    second run over an unchanged folder adds nothing.  Subfolders are not read, and source files
    are never modified, moved or removed.  Only file names pass through the driver.  Returns the
    number of files loaded by this run.
    """
    loaded = _loaded_names(spark, dest)
    new = [p for p in list_files(spark, src) if p.rsplit("/", 1)[-1] not in loaded]
    if not new:
        return 0
    # Spark reports names as in a URL; a plus sign stands for itself there
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    rows = read_rating_text(spark, new).select("*", name.alias("file_name"))
    rows.write.mode("append").parquet(dest)
    _loaded_names(spark, dest)
    return len(new)
