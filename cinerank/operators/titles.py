"""Parsing the raw item title file and using it as the title lookup.

The file's format is ``id::title::genres`` with no quoting.  Each line is split on ``::`` and
every field trimmed; a line is kept when it has at least two fields and the first is ASCII
digits that fit a signed 32-bit integer.  Everything else is set aside with its raw text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import trimmed

FIELD_SEPARATOR = "::"


class ParsedTitles(NamedTuple):
    titles: DataFrame       # line_no, item_id int, title, genres
    quarantine: DataFrame   # line_no, line (the raw text of lines that failed to parse)


def _fields(line: str = "line"):
    return F.transform(F.split(F.col(line), FIELD_SEPARATOR, -1), trimmed)


def parse_title_lines(lines: DataFrame) -> ParsedTitles:
    """Typed (line_no, item_id, title, genres) rows and the quarantined raw lines.

    Titles keep quotes and Unicode and may be empty; genres is the third field or null;
    later fields are ignored.  Repeated ids all appear.
    """
    parts = lines.select("line_no", "line", _fields().alias("f"))
    first = F.col("f")[0]
    item_id = F.when(first.rlike("^[0-9]+$"), first.try_cast("int"))
    valid = (F.size("f") >= 2) & item_id.isNotNull()
    tagged = parts.withColumn("item_id", item_id).withColumn("_ok", F.coalesce(valid, F.lit(False)))
    titles = tagged.where("_ok").select(
        "line_no", "item_id", F.col("f")[1].alias("title"), F.get(F.col("f"), 2).alias("genres"))
    quarantine = tagged.where(~F.col("_ok")).select("line_no", "line")
    return ParsedTitles(titles, quarantine)


def read_title_file(spark, path: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """Read raw ``id::title::genres`` text files as (line_no, line) for parsing.

    ``encoding`` names the files' character set (UTF-8 by default; for others the CSV reader
    decodes whole lines, with a NUL separator that text files do not contain, and skips blank
    lines rather than quarantining them).  ``line_no`` is
    an orderable position: (file path, start of the file split, position inside the split).
    Spark packs splits into partitions by size, not by file order, so a bare row id would not
    follow the lines; this key does, which is all "the later line wins" needs.
    """
    if encoding.replace("-", "").upper() == "UTF8":
        raw = spark.read.text(path).withColumnRenamed("value", "line")
    else:
        raw = spark.read.csv(path, schema="line string", sep="\u0000", quote="", escape="",
                             encoding=encoding, header=False, ignoreLeadingWhiteSpace=False,
                             ignoreTrailingWhiteSpace=False)
    position = F.struct(F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("row"))
    return raw.select(position.alias("line_no"), F.coalesce("line", F.lit("")).alias("line"))


def unique_titles(parsed: DataFrame) -> DataFrame:
    """One (item_id, title, genres) per id, from its valid line with the highest line_no."""
    latest = F.max_by(F.struct("title", "genres"), "line_no")
    return (parsed.groupBy("item_id").agg(latest.alias("t"))
            .select("item_id", "t.title", "t.genres"))


def attach_titles(recs: DataFrame, titles: DataFrame) -> DataFrame:
    """Replace each result row's title with the item's current title; untitled items drop out."""
    lookup = titles.select(F.col("item_id").cast("bigint").alias("item_id"), "title")
    return (recs.drop("title").join(lookup, "item_id", "inner")
            .select("user_id", "item_id", "score", "title"))
