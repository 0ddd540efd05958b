"""Structured Streaming job that keeps personal ratings current as rating forms arrive.

Forms are read from a folder of Parquet files as a stream.  Each micro-batch publishes just its
own forms, so its cost follows the batch and not the tables.  Readers resolve each user's
latest form over all published ones with the code of the batch job: repeated deliveries count
once, late forms never replace newer ones, and forms whose arrays differ in length are set aside.

A batch that is published twice - after a failure before the checkpoint, or because the stream
starts again with a new checkpoint folder - changes nothing.  So the ratings equal the batch job
over all forms, whatever the batch boundaries, replays or restart points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinerank.operators import forms as FM
from cinerank.sources import snapshots
from cinerank.sources.tables import SCHEMAS

FORMS = "received_forms"
MERGE_EVERY = 100  # batches


def apply_batch(forms: DataFrame, out_root: str) -> int:
    """Publish one batch of forms; returns the version."""
    return snapshots.publish(forms.sparkSession, out_root, {FORMS: forms}, note="rating forms")


def form_files(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet form files in ``source_dir`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS["rating_forms"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start(stream: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool, interval: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def start_rating_form_stream(spark: SparkSession, source_dir: str, initial: DataFrame,
                             out_root: str, checkpoint: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None,
                             interval: str | None = None, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start the stream over the Parquet form files in ``source_dir``.

    ``available_now`` processes what is there and stops (scheduled runs and tests).  Otherwise
    the query keeps running, starting a micro-batch every ``interval`` (for example
    ``"1 minute"``) or as soon as the previous one ends.  Every ``merge_every`` batches, the forms
    received so far are merged into one place, so reads don't slow down with the number of batches.
    """
    if snapshots.latest_version(spark, out_root, "personal_ratings") == 0:
        snapshots.publish(spark, out_root, {"personal_ratings": initial}, note="before any form")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, out_root)
        if batch_id % merge_every == merge_every - 1:
            snapshots.merge_versions(spark, out_root, FORMS, SCHEMAS["rating_forms"])

    return start(form_files(spark, source_dir, max_files_per_trigger), each_batch, checkpoint, available_now, interval)


def received_forms(spark: SparkSession, out_root: str) -> DataFrame:
    """Every form that the stream has taken in."""
    return snapshots.read_all(spark, out_root, FORMS, SCHEMAS["rating_forms"])


def current_ratings(spark: SparkSession, out_root: str) -> DataFrame:
    """Personal ratings after all forms so far."""
    personal = snapshots.read_latest(spark, out_root, "personal_ratings")
    return FM.apply_rating_forms(personal, received_forms(spark, out_root))


def rejected_forms(spark: SparkSession, out_root: str) -> DataFrame:
    """Forms so far whose item and score arrays differ in length."""
    return FM.rejected_forms(received_forms(spark, out_root))
