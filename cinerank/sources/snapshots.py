"""Versioned table snapshots.

Plain Parquet folders cannot be updated in place, and a job must never overwrite a path it is
reading.  So every change writes a complete new version of each affected table into its own
folder, and then publishes the version by writing a commit record under ``<root>/_commits``.
Readers take the highest committed version, so they see either all tables of a publish or
none of them.  One writer per root is assumed.

Layout::

    <root>/<table>/v00000003/part-*.parquet
    <root>/_commits/v00000003/part-*.json   {"version": 3, "tables": ["catalog", "listings"]}
    <root>/<table>/merged-00000003-<id>/part-*.parquet   all rows up to version 3, of a table that only grows
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("note", T.StringType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _folders(spark: SparkSession, root: str) -> list[str]:
    fs, p = _fs(spark, root)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def _versions_in(spark: SparkSession, folder: str, committed_only: bool = False) -> list[int]:
    """Version numbers of the ``vNNNNNNNN`` folders directly inside ``folder`` (a listing)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if committed_only and not fs.exists(status.getPath().suffix("/_SUCCESS")):
                continue
            out.append(int(name[1:]))
    return sorted(out)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Every committed version under ``root``, from a listing of the commit records."""
    return _versions_in(spark, f"{root}/_commits", committed_only=True)


def latest_version(spark: SparkSession, root: str, table: str | None = None) -> int:
    """Highest committed version under ``root`` (containing ``table`` if given); 0 if none.

    Only folder listings are read, so the cost does not grow with the data.
    """
    committed = committed_versions(spark, root)
    if table is not None:
        present = set(_versions_in(spark, f"{root}/{table}"))
        committed = [v for v in committed if v in present]
    return committed[-1] if committed else 0


def version_path(root: str, table: str, version: int) -> str:
    return f"{root}/{table}/v{version:08d}"


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], note: str = "") -> int:
    """Write every table as the next version and commit them together; return the version.

    A version folder left behind by a writer that failed before its commit is never read; the
    next publish, whichever tables it writes, takes a version number above every folder under
    the root, so no later commit can seem to cover it.
    """
    version = max((v for name in _folders(spark, root) for v in _versions_in(spark, f"{root}/{name}")),
                  default=0) + 1
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(version_path(root, name, version))
    record = spark.createDataFrame([(version, sorted(tables), note)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(f"{root}/_commits/v{version:08d}")
    return version


def read_latest(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The newest committed version of ``table``."""
    version = latest_version(spark, root, table)
    if version == 0:
        raise FileNotFoundError(f"no committed version of {table} under {root}")
    return spark.read.parquet(version_path(root, table, version))


def _merged(spark: SparkSession, root: str, table: str) -> tuple[int, str | None]:
    """The last version that a finished merge of ``table`` covers, and its folder."""
    best = 0, None
    fs, _ = _fs(spark, root)
    for name in _folders(spark, f"{root}/{table}"):
        if name.startswith("merged-"):
            version, path = int(name.split("-")[1]), f"{root}/{table}/{name}"
            if version > best[0] and fs.exists(_fs(spark, f"{path}/_SUCCESS")[1]):
                best = version, path
    return best


def read_all(spark: SparkSession, root: str, table: str, schema: T.StructType | str,
             last: int | None = None) -> DataFrame:
    """The rows of every committed version of ``table``, or up to version ``last``; empty if there is none."""
    covered, merged = _merged(spark, root, table)
    committed = {v for v in committed_versions(spark, root) if v > covered and (last is None or v <= last)}
    paths = [version_path(root, table, v) for v in _versions_in(spark, f"{root}/{table}") if v in committed]
    paths += [merged] if merged else []
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_versions(spark: SparkSession, root: str, table: str, schema: T.StructType | str,
                   reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Write the rows of every version of a table that only grows into one place, for faster reads.

    ``reduce`` may drop rows that no reader needs any more.  Versions stay where they are, so readers
    that have begun are not disturbed, and a merge that fails half-way is never read.  Versions
    published meanwhile are read beside the merged ones.
    """
    version = latest_version(spark, root, table)
    if version <= _merged(spark, root, table)[0]:
        return
    rows = reduce(read_all(spark, root, table, schema, version))
    rows.write.parquet(f"{root}/{table}/merged-{version:08d}-{uuid.uuid4().hex}")
