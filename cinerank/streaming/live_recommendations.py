"""Structured Streaming job that answers rating forms with recommendations as they arrive.

The model is fitted beforehand, and its item vectors and the titles are stored with the answers, so a
restarted stream goes on with the same model.  Each micro-batch works out the vectors of its own
users and ranks the items they have not rated.

Answers are only ever added: one row for each user and batch, with the form that it answers.  The
answer to a user's latest form counts, so replays, late forms, batch boundaries and restarts make no
difference.  From time to time the stream merges what it has added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinerank.operators import forms as FM
from cinerank.operators.foldin import fold_in
from cinerank.operators.scoring import top_k_unseen
from cinerank.sources import snapshots
from cinerank.streaming.forms_stream import MERGE_EVERY, form_files, start

ANSWERS, REJECTED = "answers", "rejected_forms"
ANSWER_SCHEMA = ("user_id bigint, submission_id bigint, submitted_at timestamp, "
                 "items array<struct<rank: int, item_id: bigint, score: float>>")
REJECTED_SCHEMA = "submission_id bigint, user_id bigint, n_item_ids int, n_scores int, submitted_at timestamp"


def answer_forms(forms: DataFrame, item_factors: DataFrame, titles: DataFrame, k: int = 9, reg: float = 0.1) -> DataFrame:
    """One row for each user with a valid form: the latest form, and up to ``k`` best items for it.

    A form's finite scores above 0 are the user's ratings.  Candidates are titled items with a vector
    that the form doesn't score above 0.  Users without a rating of such an item get no items.
    """
    winners = FM.latest_forms(FM.valid_forms(forms)).select("user_id", "submission_id", "submitted_at", "item_ids", "scores")
    rated = (winners.select("user_id", F.explode(F.arrays_zip("item_ids", "scores")).alias("e"))
             .select("user_id", F.col("e.item_ids").alias("item_id"), F.col("e.scores").alias("rating"))
             .where("item_id IS NOT NULL AND rating > 0 AND NOT isnan(rating)"))
    users = fold_in(rated.where(F.col("rating") < float("inf")), item_factors, reg)
    ranked = top_k_unseen(users, item_factors, winners.select("user_id"), titles.select("item_id"),
                          rated.select("user_id", "item_id"), k, single_precision=True)
    lists = ranked.groupBy("user_id").agg(F.sort_array(F.collect_list(
        F.struct("rank", "item_id", F.col("score").cast("float").alias("score")))).alias("items"))
    return (winners.join(lists, "user_id", "left")
            .select("user_id", "submission_id", "submitted_at", F.coalesce("items", F.array()).alias("items")))


def latest_answers(answers: DataFrame) -> DataFrame:
    """Each user's answer to the latest form."""
    last = F.max_by(F.struct("submission_id", "submitted_at", "items"), F.struct("submitted_at", "submission_id"))
    return answers.groupBy("user_id").agg(last.alias("a")).select("user_id", "a.*")


def start_live_recommendations(spark: SparkSession, source_dir: str, item_factors: DataFrame, titles: DataFrame,
                               out_root: str, checkpoint: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None, interval: str | None = None,
                               merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start answering the Parquet form files in ``source_dir``; see the rating-form stream for the triggers.

    ``item_factors`` (id, features) and ``titles`` (item_id, title) are stored by the first start under
    ``out_root``; later starts go on with those.
    """
    if snapshots.latest_version(spark, out_root, "item_factors") == 0:
        snapshots.publish(spark, out_root, {"item_factors": item_factors, "titles": titles}, note="model")
    model, names = (snapshots.read_latest(spark, out_root, t) for t in ("item_factors", "titles"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            snapshots.publish(spark, out_root, {ANSWERS: answer_forms(batch, model, names),
                                                REJECTED: FM.rejected_forms(batch)}, note="answers")
        finally:
            batch.unpersist()
        if batch_id % merge_every == merge_every - 1:
            snapshots.merge_versions(spark, out_root, ANSWERS, ANSWER_SCHEMA, latest_answers)
            snapshots.merge_versions(spark, out_root, REJECTED, REJECTED_SCHEMA, DataFrame.distinct)

    return start(form_files(spark, source_dir, max_files_per_trigger), each_batch, checkpoint, available_now, interval)


def current_recommendations(spark: SparkSession, out_root: str) -> DataFrame:
    """(user_id, rank, item_id, score, title, submission_id): each user's items for the latest form."""
    answers = latest_answers(snapshots.read_all(spark, out_root, ANSWERS, ANSWER_SCHEMA))
    names = snapshots.read_latest(spark, out_root, "titles").select(F.col("item_id").cast("bigint").alias("item_id"), "title")
    return (answers.select("user_id", "submission_id", F.inline("items")).join(names, "item_id")
            .select("user_id", "rank", "item_id", "score", "title", "submission_id"))


def rejected_forms(spark: SparkSession, out_root: str) -> DataFrame:
    """Forms so far whose item and score arrays differ in length."""
    return snapshots.read_all(spark, out_root, REJECTED, REJECTED_SCHEMA).distinct()
