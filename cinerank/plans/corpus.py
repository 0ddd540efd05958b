"""Jobs over the rating corpus and the stored personal ratings.

Each job takes a session and the folder holding the tables and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over views named after the tables;
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import ratings as R
from cinerank.plans.titles import title_lookup
from cinerank.sources.tables import Tables

# Shared SQL: usable corpus rows labelled by split, plus positive personal ratings in train.
TRAINING_SET_SQL = """
SELECT user_id, item_id, rating, ts,
       CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation' ELSE 'test' END
         AS split,
       'corpus' AS source
FROM user_ratings
WHERE rating IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
UNION ALL
SELECT user_id, item_id, rating, ts, 'train' AS split, 'personal' AS source
FROM personal_ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating > 0
"""

_WITH_TRAINING = f"WITH training AS ({TRAINING_SET_SQL})\n"


def _training(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.training_set(t.user_ratings, t.personal_ratings)


def training_set(spark: SparkSession, base: str) -> DataFrame:
    """Labelled training, validation and test rows (see :func:`ratings.training_set`)."""
    return _training(spark, base)


def write_training_set(spark: SparkSession, base: str, out_path: str) -> None:
    """Write the labelled rows partitioned by split, so a reader of one split prunes the rest."""
    _training(spark, base).write.mode("errorifexists").partitionBy("split").parquet(out_path)


KNOWN_RATINGS_SQL = _WITH_TRAINING + """
SELECT user_id, item_id, rating, ts FROM training WHERE split <> 'test'
"""


def known_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Rows the mean-rating baseline learns from: train plus validation."""
    return R.known_ratings(_training(spark, base))


SPLIT_SIZES_SQL = _WITH_TRAINING + """
SELECT s.split, CAST(count(t.split) AS BIGINT) AS n_rows
FROM (VALUES ('train'), ('validation'), ('test')) AS s(split)
LEFT JOIN training t ON t.split = s.split
GROUP BY s.split
"""


def split_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Rows per split; train includes positive personal ratings."""
    return R.split_sizes(_training(spark, base))


POSITIVE_PERSONAL_RATINGS_SQL = """
SELECT * FROM personal_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating > 0
"""


def positive_personal_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Personal ratings that count as real ratings."""
    return R.positive_ratings(Tables(spark, base).personal_ratings)


RATING_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_ratings, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT item_id) AS BIGINT) AS n_items
FROM user_ratings
"""


def rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Exact corpus size: rows, distinct raters, distinct rated items."""
    return R.rating_stats(Tables(spark, base).user_ratings)


def rating_stats_approx(spark: SparkSession, base: str) -> DataFrame:
    """Exact row count with sketch estimates (1% relative error) of distinct raters and items."""
    return R.rating_stats_approx(Tables(spark, base).user_ratings)


GLOBAL_MEAN_RATING_SQL = _WITH_TRAINING + """
SELECT avg(rating) AS mean_rating, CAST(count(*) AS BIGINT) AS n_known
FROM training WHERE split <> 'test'
"""


def global_mean_rating(spark: SparkSession, base: str) -> DataFrame:
    """Mean known rating, the constant predictor of the baseline."""
    return R.global_mean(_training(spark, base))


BASELINE_RMSE_SQL = _WITH_TRAINING + """
, m AS (SELECT avg(rating) AS mean_rating FROM training WHERE split <> 'test')
SELECT (SELECT mean_rating FROM m) AS mean_rating,
       sqrt(avg((rating - (SELECT mean_rating FROM m)) ^ 2)) AS baseline_rmse,
       CAST(count(*) AS BIGINT) AS n_test
FROM training WHERE split = 'test'
"""


def baseline_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Error of the mean-rating predictor over the whole test split."""
    return R.baseline_rmse(_training(spark, base))


COLD_START_REPORT_SQL = _WITH_TRAINING + """
, tu AS (SELECT DISTINCT user_id FROM training WHERE split = 'train'),
  ti AS (SELECT DISTINCT item_id FROM training WHERE split = 'train'),
  h AS (
    SELECT t.split, tu.user_id IS NULL AS cu, ti.item_id IS NULL AS ci
    FROM training t LEFT JOIN tu ON t.user_id = tu.user_id LEFT JOIN ti ON t.item_id = ti.item_id
    WHERE t.split <> 'train')
SELECT s.split,
       CAST(count(h.split) AS BIGINT) AS n_rows,
       CAST(count(h.split) FILTER (WHERE h.cu) AS BIGINT) AS cold_user,
       CAST(count(h.split) FILTER (WHERE h.ci) AS BIGINT) AS cold_item,
       CAST(count(h.split) FILTER (WHERE h.cu OR h.ci) AS BIGINT) AS cold_any
FROM (VALUES ('validation'), ('test')) AS s(split) LEFT JOIN h ON h.split = s.split
GROUP BY s.split
"""


def cold_start_report(spark: SparkSession, base: str) -> DataFrame:
    """Held-out rows whose user or item never occurs in train."""
    return R.cold_start_report(_training(spark, base))


VALIDATE_RATING_CORPUS_SQL = """
WITH d AS (
  SELECT user_id, item_id, rating, ts, count(*) AS c FROM user_ratings GROUP BY ALL),
p AS (SELECT user_id, item_id, count(*) AS n FROM d GROUP BY ALL),
r AS (
  SELECT count(*) FILTER (WHERE rating IS NULL) AS null_rating,
         count(*) FILTER (WHERE isnan(rating)) AS nan_rating,
         count(*) FILTER (WHERE ts IS NULL) AS null_ts,
         count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)
                          AND NOT (rating * 2 = floor(rating * 2) AND rating BETWEEN 0.5 AND 5.0))
           AS off_scale,
         count(*) FILTER (WHERE ts >= 1000000000000) AS ms_ts,
         count(*) FILTER (WHERE ts < 0) AS negative_ts,
         count(*) AS n_rows
  FROM user_ratings),
x AS (SELECT (SELECT sum(c) - count(*) FROM d) AS exact_repeat,
             (SELECT count(*) FILTER (WHERE n > 1) FROM p) AS repeated_pair)
SELECT "check", CAST(n AS BIGINT) AS n FROM (
  SELECT 'null_rating' AS "check", null_rating AS n FROM r UNION ALL
  SELECT 'nan_rating', nan_rating FROM r UNION ALL
  SELECT 'null_ts', null_ts FROM r UNION ALL
  SELECT 'off_scale', off_scale FROM r UNION ALL
  SELECT 'ms_ts', ms_ts FROM r UNION ALL
  SELECT 'negative_ts', negative_ts FROM r UNION ALL
  SELECT 'exact_repeat', exact_repeat FROM x UNION ALL
  SELECT 'repeated_pair', repeated_pair FROM x UNION ALL
  SELECT 'n_rows', n_rows FROM r)
"""


def validate_rating_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Defect profile of the corpus, one count per check."""
    return R.validate_rating_corpus(Tables(spark, base).user_ratings)


def write_corpus_profile(spark: SparkSession, base: str, out_path: str) -> None:
    """Write the defect profile as a small Parquet table next to a corpus snapshot."""
    validate_rating_corpus(spark, base).coalesce(1).write.mode("errorifexists").parquet(out_path)


DUPLICATE_RATING_PAIRS_SQL = """
SELECT user_id, item_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT rating) AS BIGINT) AS n_values,
       min(rating) AS min_rating, max(rating) AS max_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM user_ratings
WHERE rating IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
GROUP BY user_id, item_id HAVING count(*) > 1
"""


def duplicate_rating_pairs(spark: SparkSession, base: str) -> DataFrame:
    """(user, item) pairs rated more than once, with how their values disagree."""
    return R.duplicate_rating_pairs(Tables(spark, base).user_ratings)


ACCOUNT_CORPUS_OVERLAP_SQL = """
SELECT a.user_id, CAST(count(*) AS BIGINT) AS n_corpus_rows
FROM accounts a JOIN user_ratings r ON r.user_id = a.user_id
GROUP BY a.user_id
"""


def account_corpus_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Accounts whose id is also a corpus rater, with that id's corpus row count."""
    t = Tables(spark, base)
    return R.account_corpus_overlap(t.accounts, t.user_ratings)


USERS_WITHOUT_POSITIVE_RATINGS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows
FROM personal_ratings
GROUP BY user_id
HAVING count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating > 0) = 0
"""


def users_without_positive_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Users in personal_ratings with no positive rating; they cannot get recommendations."""
    return R.users_without_positive_ratings(Tables(spark, base).personal_ratings)


ITEM_RATING_SUMMARY_SQL = """
WITH titles AS (
  SELECT item_id, title FROM (
    SELECT line_no, list_transform(string_split(line, '::'), lambda x: trim(x)) AS f
    FROM title_lines) p,
  LATERAL (SELECT CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END
             AS item_id, f[2] AS title)
  WHERE len(f) >= 2 AND item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1),
s AS (
  SELECT item_id, CAST(count(*) AS BIGINT) AS n_ratings,
         CAST(count(DISTINCT user_id) AS BIGINT) AS n_raters, avg(rating) AS mean_rating
  FROM user_ratings WHERE rating IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
  GROUP BY item_id)
SELECT s.item_id, t.title, s.n_ratings, s.n_raters, s.mean_rating
FROM s LEFT JOIN titles t ON s.item_id = t.item_id
"""


def item_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per rated item: ratings, distinct raters, mean rating and current title."""
    return R.item_rating_summary(Tables(spark, base).user_ratings, title_lookup(spark, base))


RATING_ACTIVITY_BY_MONTH_SQL = """
WITH u AS (
  SELECT user_id, rating,
         CASE WHEN ts >= 1000000000000 THEN CAST(floor(ts / 1000) AS BIGINT) ELSE ts END AS s
  FROM user_ratings WHERE rating IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating))
SELECT strftime(DATE '1970-01-01' + CAST(floor(s / 86400) AS INTEGER), '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS n_ratings, CAST(count(DISTINCT user_id) AS BIGINT) AS n_raters,
       avg(rating) AS mean_rating
FROM u GROUP BY 1
"""


def rating_activity_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Ratings, distinct raters and mean rating per UTC calendar month."""
    return R.rating_activity_by_month(Tables(spark, base).user_ratings)


TOP_RATED_ITEMS_SQL = """
WITH titles AS (
  SELECT item_id, title FROM (
    SELECT line_no, list_transform(string_split(line, '::'), lambda x: trim(x)) AS f
    FROM title_lines) p,
  LATERAL (SELECT CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END
             AS item_id, f[2] AS title)
  WHERE len(f) >= 2 AND item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1),
s AS (
  SELECT item_id, CAST(count(*) AS BIGINT) AS n_ratings, avg(rating) AS mean_rating
  FROM user_ratings WHERE rating IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
  GROUP BY item_id HAVING count(*) >= 20
  ORDER BY mean_rating DESC, item_id LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY s.mean_rating DESC, s.item_id) AS INTEGER) AS rank,
       s.item_id, t.title, s.n_ratings, s.mean_rating
FROM s LEFT JOIN titles t ON s.item_id = t.item_id
"""


def top_rated_items(spark: SparkSession, base: str) -> DataFrame:
    """The 100 best-rated items with at least 20 usable ratings, with titles."""
    return R.top_rated_items(Tables(spark, base).user_ratings, title_lookup(spark, base))


RATER_ACTIVITY_PROFILE_SQL = """
WITH r AS (
  SELECT user_id, item_id, rating,
         CASE WHEN ts >= 1000000000000 THEN CAST(floor(ts / 1000) AS BIGINT) ELSE ts END AS s,
         rating IS NOT NULL AND NOT isnan(rating) AS numeric
  FROM user_ratings)
SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT item_id) AS BIGINT) AS n_items,
       min(s) AS first_ts, max(s) AS last_ts,
       CAST(count(*) FILTER (WHERE numeric AND NOT (rating * 2 = floor(rating * 2)
                                                   AND rating BETWEEN 0.5 AND 5.0)) AS DOUBLE)
         / CAST(count(*) FILTER (WHERE numeric) AS DOUBLE) AS off_scale_share
FROM r GROUP BY user_id
"""


def rater_activity_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per corpus rater: rows, items, first and last rating time, share of off-scale ratings."""
    return R.rater_activity_profile(Tables(spark, base).user_ratings)


GENRE_RATING_SUMMARY_SQL = """
WITH titles AS (
  SELECT item_id, genres FROM (
    SELECT line_no, list_transform(string_split(line, '::'), lambda x: trim(x)) AS f
    FROM title_lines) p,
  LATERAL (SELECT CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END
             AS item_id, f[3] AS genres)
  WHERE len(f) >= 2 AND item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1),
g AS (
  SELECT DISTINCT CAST(item_id AS BIGINT) AS item_id, trim(x) AS genre
  FROM titles, unnest(string_split(coalesce(genres, ''), '|')) AS t(x)
  WHERE trim(x) <> ''),
u AS (SELECT * FROM user_ratings WHERE rating IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)),
per_item AS (SELECT item_id, count(*) AS n, sum(rating) AS s FROM u GROUP BY item_id)
SELECT g.genre, CAST(count(*) AS BIGINT) AS n_items,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_ratings,
       CAST((SELECT count(DISTINCT u.user_id) FROM u JOIN g g2 ON u.item_id = g2.item_id
             WHERE g2.genre = g.genre) AS BIGINT) AS n_raters,
       sum(p.s) / sum(p.n) AS mean_rating
FROM g LEFT JOIN per_item p ON g.item_id = p.item_id
GROUP BY g.genre
"""


def genre_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per genre: titled items, usable ratings, distinct raters and mean rating."""
    return R.genre_rating_summary(Tables(spark, base).user_ratings, title_lookup(spark, base))
