"""Versioned snapshots and the rating-form stream, checked against the batch job.

The forms and ratings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from cinerank.session import shared_dir
from cinerank.sources import snapshots
from cinerank.sources.tables import RATINGS, SCHEMAS
from cinerank.streaming.forms_stream import (apply_batch, current_ratings, rejected_forms,
                                             start_rating_form_stream)

UTC = dt.timezone.utc


def _root(spark, label):
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def test_publish_together_and_read_latest(spark):
    root = _root(spark, "snap")
    a1 = spark.createDataFrame([(1,)], "x int")
    assert snapshots.publish(spark, root, {"a": a1, "b": a1}) == 1
    a2 = spark.createDataFrame([(2,), (3,)], "x int")
    assert snapshots.publish(spark, root, {"a": a2}) == 2
    assert snapshots.read_latest(spark, root, "a").count() == 2
    assert snapshots.read_latest(spark, root, "b").count() == 1
    # a version folder left by a writer that failed before its commit is passed over
    a2.write.parquet(snapshots.version_path(root, "a", 3))
    assert snapshots.publish(spark, root, {"a": a1}) == 4
    assert snapshots.read_latest(spark, root, "a").count() == 1


def _t(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


FORMS = [
    (1, 5, [1, 2], [4.0, 0.0], _t(1), _t(1)),
    (2, 5, [3], [5.0], _t(2), _t(9)),               # arrives late, after form 1's replay
    (1, 5, [1, 2], [4.0, 0.0], _t(1), _t(10)),      # replay of form 1
    (3, 6, [4, 4, 5], [1.0, 2.0], _t(3), _t(3)),    # unequal arrays: rejected
    (4, 7, [], [], _t(4), _t(4)),                   # empty form: user 7 keeps nothing
    (5, 8, [9], [float("nan")], _t(5), _t(5)),
]


def test_new_checkpoint_folder_loses_no_form(spark):
    personal = spark.createDataFrame([(1, 9, 3.0, 1)], RATINGS)
    root = _root(spark, "restart")
    landing, out = f"{root}/landing", f"{root}/out"
    for i, form in enumerate([(1, 5, [1], [4.0], _t(1), _t(1)), (2, 6, [2], [3.0], _t(2), _t(2))]):
        spark.createDataFrame([form], SCHEMAS["rating_forms"]).write.mode("append").parquet(landing)
        start_rating_form_stream(spark, landing, personal, out, f"{root}/checkpoint{i}").awaitTermination()
    assert {r["user_id"] for r in current_ratings(spark, out).collect()} == {1, 5, 6}


def test_a_batch_writes_its_own_forms_only(spark):
    root = _root(spark, "small")
    many = [(i, i, [1], [4.0], _t(1), _t(1)) for i in range(50)]
    apply_batch(spark.createDataFrame(many, SCHEMAS["rating_forms"]), root)
    version = apply_batch(spark.createDataFrame([(99, 5, [1], [4.0], _t(2), _t(2))], SCHEMAS["rating_forms"]), root)
    assert spark.read.parquet(snapshots.version_path(root, "received_forms", version)).count() == 1


def test_uncommitted_table_stays_hidden_when_another_is_published(spark):
    root = _root(spark, "hidden")
    good, bad = spark.createDataFrame([(1,)], "x int"), spark.createDataFrame([(2,)], "x int")
    snapshots.publish(spark, root, {"a": good, "b": good})
    bad.write.parquet(snapshots.version_path(root, "a", 2))  # as a failed writer leaves it
    snapshots.publish(spark, root, {"b": good})
    assert [r["x"] for r in snapshots.read_latest(spark, root, "a").collect()] == [1]
