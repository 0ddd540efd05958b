"""Model jobs: fit, tune, evaluate and recommend from the rating corpus and personal ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import forms as FM
from cinerank.operators import ratings as R
from cinerank.operators import recommend as RC
from cinerank.operators import intervals, similar
from cinerank.operators.hits import hit_quality, most_rated_unseen, relevant_items
from cinerank.operators.aging import model_aging as age_model
from cinerank.operators.model import DEFAULT_BLOCKS, factor_tables, fit_als, grid_search, predict
from cinerank.operators.reasons import recommendation_reasons as find_reasons
from cinerank.operators.scoring import evaluation_summary, top_k_unseen
from cinerank.plans.titles import TITLE_LOOKUP_CTE, title_lookup
from cinerank.session import reliable_checkpoint
from cinerank.sources import snapshots
from cinerank.sources.tables import Tables


def _training(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.training_set(t.user_ratings, t.personal_ratings)


def _split(training: DataFrame, name: str) -> DataFrame:
    return training.where(F.col("split") == name)


def fit_factor_model(spark: SparkSession, base: str) -> DataFrame:
    """Factor tables of one model (rank 8, reg 0.1, 10 iterations, seed 42) fitted on train."""
    model = fit_als(_split(_training(spark, base), "train"), rank=8, reg=0.1, iterations=10)
    return factor_tables(model)


def tune_factor_grid(spark: SparkSession, base: str) -> DataFrame:
    """Validation RMSE of each of the eight grid trials and which one is chosen."""
    training = _training(spark, base)
    return grid_search(_split(training, "train"), _split(training, "validation")).trials


def evaluate_best_model(spark: SparkSession, base: str) -> DataFrame:
    """Test RMSE of the chosen trial against the mean-rating predictor, in one row."""
    training = _training(spark, base)
    grid = grid_search(_split(training, "train"), _split(training, "validation"))
    test_scored = predict(grid.model, _split(training, "test"))
    return evaluation_summary(test_scored, training)


def evaluation_intervals(spark: SparkSession, base: str) -> DataFrame:
    """The chosen trial's test error, the mean predictor's and the improvement, each with 95 % bounds."""
    training = _training(spark, base)
    model = grid_search(_split(training, "train"), _split(training, "validation")).model
    return intervals.evaluation_intervals(reliable_checkpoint(predict(model, _split(training, "test"))), training)


def _recommend(spark: SparkSession, base: str, exclude: str) -> RC.Recommendation:
    t = Tables(spark, base)
    return RC.recommend(t.user_ratings, t.personal_ratings, title_lookup(spark, base),
                        t.rec_results, exclude=exclude)


def recommend_for_targets(spark: SparkSession, base: str) -> DataFrame:
    """Each target's nine best unseen titled items from one tuned model."""
    return _recommend(spark, base, "personal").recs


def recommend_excluding_history(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`recommend_for_targets`, also excluding everything the target rated before."""
    return _recommend(spark, base, "all").recs


def recommend_job(spark: SparkSession, base: str, out_root: str, exclude: str = "personal",
                  targets: DataFrame | list[int] | None = None, blocks: int = DEFAULT_BLOCKS) -> int:
    """Run the whole job and publish the next stored results together with its trial metrics,
    the chosen model's test evaluation and the targets it skipped.  Returns the version."""
    t = Tables(spark, base)
    rec = RC.recommend(t.user_ratings, t.personal_ratings, title_lookup(spark, base),
                       t.rec_results, targets=targets, exclude=exclude, blocks=blocks)
    return snapshots.publish(spark, out_root, {"rec_results": rec.results, "trials": rec.trials,
                                               "evaluation": rec.evaluation,
                                               "skipped_targets": rec.skipped},
                             note=f"recommend exclude={exclude}")


def _after_forms(spark: SparkSession, base: str, users: list[int] | None,
                 blocks: int = DEFAULT_BLOCKS) -> tuple[DataFrame, DataFrame, RC.Recommendation]:
    """The users' forms, everyone's next personal ratings, and the users' recommendations."""
    t = Tables(spark, base)
    forms = t.rating_forms if users is None else FM.rows_for_users(t.rating_forms, users)
    personal = reliable_checkpoint(FM.apply_rating_forms(t.personal_ratings, forms))
    rec = RC.recommend(t.user_ratings, personal, title_lookup(spark, base), t.rec_results,
                       targets=FM.form_users(forms) if users is None else users, blocks=blocks)
    return forms, personal, rec


def _with_pictures(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per recommendation and catalog row of its item; uncatalogued items drop out."""
    return (recs.join(catalog.select("item_id", "picture"), "item_id")
            .select("user_id", "rank", "item_id", "score", "title", "picture"))


def recommend_after_forms(spark: SparkSession, base: str) -> DataFrame:
    """Results pages of everyone who sent a rating form, once the forms are taken in."""
    return _with_pictures(_after_forms(spark, base, None)[2].recs, Tables(spark, base).catalog_entries)


def recommend_after_forms_job(spark: SparkSession, base: str, out_root: str,
                              targets: list[int] | None = None, blocks: int = DEFAULT_BLOCKS) -> int:
    """Take in the users' forms, recommend, and publish all next tables as one version.

    Other users' stored results stay.  Published beside them are the results pages, the refused
    forms, the trial metrics and the users who could not be served.
    """
    forms, personal, rec = _after_forms(spark, base, targets, blocks)
    return snapshots.publish(spark, out_root, {
        "personal_ratings": personal, "rejected_forms": FM.rejected_forms(forms),
        "rec_results": rec.results, "trials": rec.trials, "skipped_targets": rec.skipped,
        "result_pages": _with_pictures(rec.recs, Tables(spark, base).catalog_entries),
    }, note="recommend after forms")


def top9_hit_quality(spark: SparkSession, base: str) -> DataFrame:
    """Whether nine recommendations hold what users liked in the test split: model against most rated."""
    training = _training(spark, base)
    train = _split(training, "train")
    model = grid_search(train, _split(training, "validation")).model
    relevant = reliable_checkpoint(relevant_items(training))
    users = relevant.select("user_id").distinct()
    candidates = (title_lookup(spark, base).select(F.col("item_id").cast("bigint").alias("item_id"))
                  .join(train.select("item_id"), "item_id", "left_semi"))
    seen = train.select("user_id", "item_id").distinct()
    lists = {"model": top_k_unseen(model.userFactors, model.itemFactors, users, candidates, seen, 9,
                                   single_precision=True),
             "popular": most_rated_unseen(train, users, candidates, seen, 9)}
    rows = [hit_quality(found, relevant).select(F.lit(method).alias("method"), "*")
            for method, found in lists.items()]
    return rows[0].unionByName(rows[1])


SIMILAR_ITEMS_SQL = f"""
WITH {TITLE_LOOKUP_CTE},
r AS (SELECT user_id, item_id, avg(rating) AS rating FROM user_ratings
      WHERE isfinite(rating) AND user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL),
m AS (SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM r),
z AS (SELECT user_id, item_id, CASE WHEN abs(d) < 1e-9 THEN 0 ELSE d END AS d FROM m),
p AS (SELECT a.item_id, b.item_id AS similar_id, count(*) AS n_common, sum(a.d * b.d) AS ab,
             sqrt(sum(a.d * a.d) * sum(b.d * b.d)) AS root
      FROM z a JOIN z b ON a.user_id = b.user_id AND a.item_id <> b.item_id
      GROUP BY ALL HAVING count(*) >= 20),
s AS (SELECT item_id, similar_id, round(ab / nullif(root, 0), 6) AS similarity, n_common FROM p)
SELECT s.item_id, CAST(row_number() OVER (PARTITION BY s.item_id
                                          ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank,
       similar_id, similarity, n_common, t.title
FROM s JOIN titles t ON t.item_id = s.similar_id WHERE similarity > 0 QUALIFY rank <= 10
"""


def similar_items(spark: SparkSession, base: str) -> DataFrame:
    """The ten items most alike in how the same users rated them, for every rated item."""
    return similar.similar_items(Tables(spark, base).user_ratings, title_lookup(spark, base))


UNSEEN_CANDIDATE_COUNTS_SQL = f"""
WITH {TITLE_LOOKUP_CTE},
pos AS (SELECT DISTINCT user_id, item_id FROM personal_ratings
        WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating > 0),
ex AS (SELECT user_id, count(*) AS n FROM pos WHERE item_id IN (SELECT item_id FROM titles)
       GROUP BY user_id)
SELECT u.user_id, (SELECT count(*) FROM titles) AS n_titled,
       CAST(coalesce(ex.n, 0) AS BIGINT) AS n_excluded,
       (SELECT count(*) FROM titles) - CAST(coalesce(ex.n, 0) AS BIGINT) AS n_candidates
FROM (SELECT DISTINCT user_id FROM pos) u LEFT JOIN ex ON u.user_id = ex.user_id
"""


def unseen_candidate_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per target: titled items, those the target rated positively, and the difference."""
    t = Tables(spark, base)
    titles = title_lookup(spark, base).select(F.col("item_id").cast("bigint").alias("item_id"))
    positive = R.positive_ratings(t.personal_ratings).select("user_id", "item_id").distinct()
    n_titled = titles.agg(F.count(F.lit(1))).scalar()
    excluded = (positive.join(titles, "item_id", "left_semi").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_excluded")))
    targets = positive.select("user_id").distinct()
    return (targets.join(excluded, "user_id", "left")
            .select("user_id", n_titled.alias("n_titled"),
                    F.coalesce("n_excluded", F.lit(0)).cast("bigint").alias("n_excluded"))
            .withColumn("n_candidates", F.col("n_titled") - F.col("n_excluded")))


def recommend_all_raters(spark: SparkSession, base: str, k: int = 9) -> DataFrame:
    """Every corpus rater's ``k`` best titled items they have not rated, from one model.

    The model is the single fit of :func:`fit_factor_model`; candidates exclude every item in
    the rater's corpus rows.  This is the all-users workload: the blocked scorer ranks each
    rater against every titled item without materialising the pairs.
    """
    t = Tables(spark, base)
    model = fit_als(_split(_training(spark, base), "train"), rank=8, reg=0.1, iterations=10)
    raters = t.user_ratings.select("user_id").distinct()
    titles = title_lookup(spark, base)
    ranked = top_k_unseen(model.userFactors, model.itemFactors, raters, titles.select("item_id"),
                          t.user_ratings.select("user_id", "item_id"), k, single_precision=True)
    return RC.titled(ranked.withColumn("score", F.col("score").cast("float")), titles)


def recommendation_reasons(spark: SparkSession, base: str) -> DataFrame:
    """For each of a target's nine best items, the rated items that speak for it most.

    The model is that of :func:`fit_factor_model`; nothing the target rated before is recommended.
    """
    t = Tables(spark, base)
    train = reliable_checkpoint(_split(_training(spark, base), "train"))
    model = fit_als(train, rank=8, reg=0.1, iterations=10)
    targets = R.positive_ratings(t.personal_ratings).select("user_id").distinct()
    titles = reliable_checkpoint(title_lookup(spark, base).select(F.col("item_id").cast("bigint").alias("item_id"), "title"))
    recs = top_k_unseen(model.userFactors, model.itemFactors, targets, titles,
                        RC.history_exclusions(targets, t.personal_ratings, t.user_ratings, "all"), 9,
                        single_precision=True)
    recs = reliable_checkpoint(recs.withColumn("score", F.col("score").cast("float")))
    names = titles.select(F.col("item_id").alias("reason_id"), F.col("title").alias("reason_title"))
    return (find_reasons(recs, train, model.itemFactors).join(names, "reason_id", "left")
            .select("user_id", "rank", "item_id", "score", "reason_no", "reason_id", "reason_title",
                    "contribution", "rest"))


def model_aging(spark: SparkSession, base: str) -> DataFrame:
    """How well a model fitted before each year from 2020 to 2024 predicts the years that follow."""
    return age_model(Tables(spark, base).user_ratings)
