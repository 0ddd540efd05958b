"""Text exports for hand-off: ratings and stored results as ``::``-delimited lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.sources import text
from cinerank.sources.tables import Tables

RATING_FIELDS = ["user_id", "item_id", "rating", "ts"]
RESULT_FIELDS = ["user_id", "item_id", "score", "title"]

FORMAT_RATING_LINES_SQL = """
SELECT user_id || '::' || item_id || '::'
       || CASE WHEN CAST(rating AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(rating AS VARCHAR) END || '::' || ts AS line
FROM user_ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
"""


def format_rating_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every complete corpus row as a 'user::item::rating::ts' line."""
    return text.format_lines(Tables(spark, base).user_ratings, RATING_FIELDS).lines


def format_rating_lines_job(spark: SparkSession, base: str, out_path: str) -> int:
    """Write the corpus as text files; return the number of rows refused for nulls."""
    out = text.format_lines(Tables(spark, base).user_ratings, RATING_FIELDS)
    text.write_lines(out.lines, out_path)
    return out.refused.count()


EXPORT_RECOMMENDATION_LINES_SQL = """
SELECT user_id || '::' || item_id || '::'
       || CASE WHEN CAST(score AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(score AS VARCHAR) END || '::' || title AS line
FROM rec_results
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND score IS NOT NULL AND title IS NOT NULL
"""


def export_recommendation_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every complete stored result as a 'user::item::score::title' line."""
    return text.format_lines(Tables(spark, base).rec_results, RESULT_FIELDS).lines


def export_recommendation_lines_job(spark: SparkSession, base: str, out_path: str) -> int:
    """Write stored results as text files; return the number of rows refused for nulls."""
    out = text.format_lines(Tables(spark, base).rec_results, RESULT_FIELDS)
    text.write_lines(out.lines, out_path)
    return out.refused.count()
