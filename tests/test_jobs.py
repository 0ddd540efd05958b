"""Jobs that write: snapshots, quarantines, reports and text exports, on the smallest tables."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cinerank.plans import accounts, catalog, corpus, exports, forms, recommend, titles
from cinerank.session import shared_dir
from cinerank.sources import snapshots
from cinerank.sources.tables import Tables


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _out(spark, label):
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def test_register_accounts_job(spark, small):
    root = _out(spark, "accounts")
    version, refused = accounts.register_accounts_job(spark, small, root)
    assert version == 1
    t = Tables(spark, small)
    assert refused == t.signups.where("username IS NULL").count()
    got = snapshots.read_latest(spark, root, "accounts")
    assert got.count() == t.accounts.count() + t.signups.count() - refused


def test_catalog_edits_publish_both_tables_together(spark, small):
    root = _out(spark, "catalog")
    version = catalog.apply_catalog_edits_job(spark, small, root)
    cat = snapshots.read_latest(spark, root, "catalog_entries")
    lst = snapshots.read_latest(spark, root, "listing_feed")
    ignored = snapshots.read_latest(spark, root, "ignored_edits")
    assert snapshots.latest_version(spark, root, "listing_feed") == version
    t = Tables(spark, small)
    adds = t.catalog_edits.where(F.lower(F.trim("action")) == "add").count()
    assert lst.count() >= adds and cat.count() >= adds
    assert ignored.where(F.lower(F.trim("action")).isin("add", "remove")).count() == 0
    top = lst.agg(F.max("listing_id")).first()[0]
    assert top == t.listing_feed.agg(F.max("listing_id")).first()[0] + adds


def test_rating_forms_job_writes_snapshot_and_quarantine(spark, small):
    root = _out(spark, "forms")
    forms.apply_rating_forms_job(spark, small, root)
    got = snapshots.read_latest(spark, root, "personal_ratings")
    assert got.count() == forms.apply_rating_forms(spark, small).count()
    rejected = snapshots.read_latest(spark, root, "rejected_forms")
    assert rejected.where("n_item_ids = n_scores").count() == 0


def test_title_quarantine_is_written_and_counted(spark, small):
    root = _out(spark, "titles")
    n = titles.write_parsed_titles(spark, small, root)
    assert n == titles.quarantined_title_lines(spark, small).count()
    assert spark.read.parquet(f"{root}/titles").count() == titles.parse_title_lines(
        spark, small).count()


def test_text_exports_and_profile_and_training_partitions(spark, small):
    lines = _out(spark, "lines")
    refused = exports.format_rating_lines_job(spark, small, lines)
    t = Tables(spark, small)
    complete = t.user_ratings.dropna().count() + t.user_ratings.where(
        F.isnan("rating") & F.col("ts").isNotNull()).count()
    assert spark.read.text(lines).count() == complete
    assert refused == t.user_ratings.count() - complete
    recs = _out(spark, "recs")
    exports.export_recommendation_lines_job(spark, small, recs)
    assert spark.read.text(recs).count() == t.rec_results.dropna().count()
    profile = _out(spark, "profile")
    corpus.write_corpus_profile(spark, small, profile)
    assert spark.read.parquet(profile).count() == 9
    split_root = _out(spark, "training")
    corpus.write_training_set(spark, small, split_root)
    parts = sorted(d for d in os.listdir(split_root.replace("file:", "")) if d.startswith("split="))
    assert parts == ["split=test", "split=train", "split=validation"]
    test_only = spark.read.parquet(split_root).where("split = 'test'")
    assert "PartitionFilters: [isnotnull(split" in test_only._jdf.queryExecution() \
        .executedPlan().toString()


@pytest.mark.slow
def test_recommend_job_replaces_only_served_users(spark, small):
    root = _out(spark, "recommend")
    recommend.recommend_job(spark, small, root)
    results = snapshots.read_latest(spark, root, "rec_results")
    skipped = snapshots.read_latest(spark, root, "skipped_targets")
    trials = snapshots.read_latest(spark, root, "trials")
    assert trials.count() == 8 and trials.where("chosen").count() == 1
    evaluation = snapshots.read_latest(spark, root, "evaluation").first()
    assert evaluation["n_scored"] + evaluation["n_cold"] > 0
    assert evaluation["test_rmse"] < evaluation["baseline_rmse"]
    t = Tables(spark, small)
    kept = t.rec_results.join(skipped, "user_id", "left_semi")
    assert kept.exceptAll(results).count() == 0
    assert results.groupBy("user_id").count().where("count > 9").join(
        t.rec_results.groupBy("user_id").count().where("count > 9"), "user_id",
        "left_anti").count() == 0
