"""Jobs over the raw item title file: parsing, the per-id lookup, and titling results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import titles as TL
from cinerank.sources.tables import Tables

PARSED_TITLES_SQL = """
WITH f AS (
  SELECT line_no, list_transform(string_split(line, '::'), lambda x: trim(x)) AS f FROM title_lines),
v AS (
  SELECT line_no, f,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS item_id
  FROM f)
SELECT line_no, item_id, f[2] AS title, f[3] AS genres FROM v
WHERE len(f) >= 2 AND item_id IS NOT NULL
"""

UNIQUE_TITLES_SQL = f"""
WITH parsed AS ({PARSED_TITLES_SQL})
SELECT item_id, title, genres FROM parsed
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1
"""

# One title per item: the lookup used wherever results are titled.
TITLE_LOOKUP_CTE = f"titles AS ({UNIQUE_TITLES_SQL})"

ATTACH_TITLES_SQL = f"""
WITH {TITLE_LOOKUP_CTE}
SELECT r.user_id, r.item_id, r.score, t.title
FROM rec_results r JOIN titles t ON r.item_id = t.item_id
"""


def _parsed_titles(spark: SparkSession, base: str) -> TL.ParsedTitles:
    return TL.parse_title_lines(Tables(spark, base).title_lines)


def title_lookup(spark: SparkSession, base: str) -> DataFrame:
    """(item_id, title, genres), one row per id, the later line winning."""
    return TL.unique_titles(_parsed_titles(spark, base).titles)


def parse_title_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of every valid title line."""
    return _parsed_titles(spark, base).titles


def quarantined_title_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines of the title file that failed to parse, with their line numbers."""
    return _parsed_titles(spark, base).quarantine


def write_parsed_titles(spark: SparkSession, base: str, out_root: str) -> int:
    """Write parsed titles and the quarantine side by side; return the quarantined count."""
    parsed = _parsed_titles(spark, base)
    parsed.titles.write.mode("overwrite").parquet(f"{out_root}/titles")
    parsed.quarantine.write.mode("overwrite").parquet(f"{out_root}/quarantine")
    return spark.read.parquet(f"{out_root}/quarantine").count()


QUARANTINED_TITLE_LINES_SQL = f"""
WITH parsed AS ({PARSED_TITLES_SQL})
SELECT line_no, line FROM title_lines WHERE line_no NOT IN (SELECT line_no FROM parsed)
"""


def unique_titles(spark: SparkSession, base: str) -> DataFrame:
    """The title lookup used for recommendation output."""
    return title_lookup(spark, base)


def attach_titles(spark: SparkSession, base: str) -> DataFrame:
    """Stored results with the current title of their item; untitled items drop out."""
    return TL.attach_titles(Tables(spark, base).rec_results, title_lookup(spark, base))
