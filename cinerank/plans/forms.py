"""Jobs that turn rating forms into stored personal ratings, and the deletes that precede them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import forms as FM
from cinerank.sources import snapshots
from cinerank.sources.tables import Tables

# Distinct forms (first delivery) and the valid ones among them.
_FORMS_CTE = """
d AS (SELECT * FROM rating_forms
      QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY received_at) = 1),
v AS (SELECT * FROM d WHERE len(item_ids) = len(scores)),
w AS (SELECT * FROM v
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC,
                                                               submission_id DESC) = 1)
"""

EXPLODE_RATING_FORMS_SQL = f"""
WITH {_FORMS_CTE}
SELECT submission_id, CAST(generate_subscripts(item_ids, 1) AS INTEGER) AS pos, user_id,
       unnest(item_ids) AS item_id, unnest(scores) AS score, submitted_at
FROM v WHERE len(item_ids) > 0
"""


def explode_rating_forms(spark: SparkSession, base: str) -> DataFrame:
    """One row per (item, score) position of each distinct valid form."""
    return FM.explode_forms(Tables(spark, base).rating_forms).rows


REJECTED_RATING_FORMS_SQL = f"""
WITH {_FORMS_CTE}
SELECT submission_id, user_id, CAST(len(item_ids) AS INTEGER) AS n_item_ids,
       CAST(len(scores) AS INTEGER) AS n_scores, submitted_at
FROM d WHERE len(item_ids) <> len(scores)
"""


def rejected_rating_forms(spark: SparkSession, base: str) -> DataFrame:
    """Distinct forms with unequal array lengths, with both lengths."""
    return FM.explode_forms(Tables(spark, base).rating_forms).rejected


LATEST_FORM_PER_USER_SQL = f"""
WITH {_FORMS_CTE},
n AS (SELECT user_id, count(*) AS n_forms FROM v GROUP BY user_id)
SELECT w.user_id, w.submission_id, w.submitted_at, CAST(len(w.item_ids) AS INTEGER) AS n_items,
       CAST(n.n_forms AS BIGINT) AS n_forms
FROM w JOIN n USING (user_id)
"""


def latest_form_per_user(spark: SparkSession, base: str) -> DataFrame:
    """The form that decides each user's personal ratings."""
    return FM.latest_form_per_user(Tables(spark, base).rating_forms)


APPLY_RATING_FORMS_SQL = f"""
WITH {_FORMS_CTE}
SELECT user_id, item_id, rating, ts, CAST(NULL AS BIGINT) AS submission_id
FROM personal_ratings WHERE user_id NOT IN (SELECT user_id FROM w)
UNION ALL
SELECT user_id, unnest(item_ids) AS item_id, unnest(scores) AS rating,
       CAST(floor(epoch_ms(submitted_at) / 1000) AS BIGINT) AS ts, submission_id
FROM w WHERE len(item_ids) > 0
"""


def apply_rating_forms(spark: SparkSession, base: str) -> DataFrame:
    """Next personal ratings after every user's latest valid form replaces their set."""
    t = Tables(spark, base)
    return FM.apply_rating_forms(t.personal_ratings, t.rating_forms)


def apply_rating_forms_job(spark: SparkSession, base: str, out_root: str) -> int:
    """Write the next personal_ratings snapshot and the quarantined forms as one version."""
    t = Tables(spark, base)
    return snapshots.publish(spark, out_root, {
        "personal_ratings": FM.apply_rating_forms(t.personal_ratings, t.rating_forms),
        "rejected_forms": FM.rejected_forms(t.rating_forms),
    }, note="apply_rating_forms")


RATING_STAMPS_SQL = """
SELECT submission_id, CAST(floor(epoch_ms(min(submitted_at)) / 1000) AS BIGINT) AS stamp,
       CAST(substr(CAST(epoch_ms(min(submitted_at)) AS VARCHAR), 2, 9) AS BIGINT) AS legacy_stamp
FROM rating_forms GROUP BY submission_id
"""


def rating_stamps(spark: SparkSession, base: str) -> DataFrame:
    """Full-second and legacy nine-digit stamps of each distinct submission."""
    return FM.rating_stamps(Tables(spark, base).rating_forms)


ROWS_FOR_USERS_SQL = """
SELECT * FROM personal_ratings WHERE user_id IN (SELECT user_id FROM rating_forms)
"""


def rows_for_users(spark: SparkSession, base: str) -> DataFrame:
    """Stored personal ratings of every user who sent a rating form."""
    t = Tables(spark, base)
    return FM.rows_for_users(t.personal_ratings, FM.form_users(t.rating_forms))


DELETE_USER_RATINGS_SQL = """
SELECT * FROM personal_ratings WHERE user_id NOT IN (SELECT user_id FROM rating_forms)
"""


def delete_user_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Personal ratings left after removing those of every user who sent a form."""
    t = Tables(spark, base)
    return FM.delete_by_key(t.personal_ratings, FM.form_users(t.rating_forms))


DELETE_USER_RECOMMENDATIONS_SQL = """
SELECT * FROM rec_results WHERE user_id NOT IN (SELECT user_id FROM personal_ratings)
"""


def delete_user_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Stored results left after removing those of the users about to be recomputed."""
    t = Tables(spark, base)
    return FM.delete_by_key(t.rec_results, t.personal_ratings.select("user_id"))
