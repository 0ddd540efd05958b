"""Odd files, texts and numbers that must not lose, repeat or change rows; all made up."""

from __future__ import annotations

import uuid

import numpy as np
import pytest

from cinerank.operators import ratings, scoring, titles
from cinerank.session import shared_dir
from cinerank.sources import text
from cinerank.sources.tables import RATINGS


def _folder(spark, tmp_path):
    return str(tmp_path), f"{shared_dir(spark)}/landed-{uuid.uuid4().hex}"


def test_file_names_load_once_and_keep_their_text(spark, tmp_path):
    src, dest = _folder(spark, tmp_path)
    names = ["a b.txt", "x%20y.txt", "c+d.txt", "20240101"]
    for i, name in enumerate(names):
        (tmp_path / name).write_text(f"{i}::1::3.0::10\n")
    assert text.ingest_folder(spark, src, dest) == 4
    assert text.ingest_folder(spark, src, dest) == 0
    rows = spark.read.parquet(dest)
    assert dict(rows.dtypes)["file_name"] == "string"
    assert sorted(r["file_name"] for r in rows.collect()) == sorted(names)


def test_aborted_write_is_loaded_by_the_next_run(spark, tmp_path):
    src, dest = _folder(spark, tmp_path)
    (tmp_path / "one.txt").write_text("1::1::3.0::10\nx::1::3.0::10\n")
    with pytest.raises(Exception):
        text.ingest_folder(spark, src, dest)
    (tmp_path / "one.txt").write_text("1::1::3.0::10\n2::1::3.0::10\n")
    assert text.ingest_folder(spark, src, dest) == 1
    assert spark.read.parquet(dest).count() == 2


def test_run_without_new_files_reads_no_ratings(spark, tmp_path):
    src, dest = _folder(spark, tmp_path)
    (tmp_path / "one.txt").write_text("1::1::3.0::10\n")
    assert text.ingest_folder(spark, src, dest) == 1
    (part,) = [p.rsplit("/", 1)[-1] for p in text.list_files(spark, dest)]
    scanned = []
    read = text.F.col
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(text.F, "col", lambda name: scanned.append(name) or read(name))
        assert text.ingest_folder(spark, src, dest) == 0
    assert not scanned
    record = spark.read.parquet(f"{dest}/_loaded/names").collect()
    assert [(r["data_file"], r["file_name"]) for r in record] == [(part, "one.txt")]


def test_run_that_ends_before_its_record_is_not_repeated(spark, tmp_path, monkeypatch):
    src, dest = _folder(spark, tmp_path)
    (tmp_path / "one.txt").write_text("1::1::3.0::10\n")
    with monkeypatch.context() as patch:
        patch.setattr(text, "_loaded_names", lambda *_: set())
        assert text.ingest_folder(spark, src, dest) == 1
    assert text.ingest_folder(spark, src, dest) == 0
    (tmp_path / "two.txt").write_text("2::1::3.0::10\n")
    assert text.ingest_folder(spark, src, dest) == 1
    assert sorted(r["user_id"] for r in spark.read.parquet(dest).collect()) == [1, 2]


def test_malformed_line_fails_whatever_is_read(spark, tmp_path):
    (tmp_path / "r.txt").write_text("1::1::3::10\nx::1::3::10\n")
    for read in (lambda df: df.count(), lambda df: df.select("rating").collect()):
        with pytest.raises(Exception):
            read(text.read_rating_text(spark, str(tmp_path)))


def test_titles_lose_tabs_and_line_ends(spark):
    lines = spark.createDataFrame([(1, "\t7 :: A film\r::\tDrama \r")], "line_no long, line string")
    row = titles.parse_title_lines(lines).titles.first()
    assert (row["item_id"], row["title"], row["genres"]) == (7, "A film", "Drama")


def test_equal_ratings_have_no_baseline_error(spark):
    rows = [(1, i, 4.1, "train") for i in range(7)] + [(2, i, 4.1, "test") for i in range(7)]
    training = spark.createDataFrame(rows, "user_id long, item_id long, rating double, split string")
    assert ratings.baseline_rmse(training).first()["baseline_rmse"] == 0.0


def test_rater_without_numeric_rating_has_no_share(spark):
    corpus = spark.createDataFrame([(1, 1, None, 5), (2, 1, 3.0, 5)], RATINGS)
    shares = {r["user_id"]: r["off_scale_share"] for r in ratings.rater_activity_profile(corpus).collect()}
    assert shares == {1: None, 2: 0.0}


def test_equal_stored_scores_rank_by_item(spark):
    # the second item is better by less than a 32-bit float can tell
    vectors = "id int, features array<double>"
    users = spark.createDataFrame([(1, [1.0])], vectors)
    items = spark.createDataFrame([(10, [3.0]), (20, [3.0 + 1e-9]), (30, [2.0])], vectors)
    targets, pool = spark.createDataFrame([(1,)], "user_id long"), items.selectExpr("cast(id as long) item_id")
    def best(k, **how):
        return [r["item_id"] for r in scoring.top_k_unseen(users, items, targets, pool, None, k, **how).collect()]
    assert best(2) == [20, 10]
    assert best(2, single_precision=True) == [10, 20]
    assert best(1, single_precision=True) == [10]


def test_long_histories_split_blocks_without_changing_ranks(spark):
    rng = np.random.default_rng(3)
    vectors = "id int, features array<double>"
    users = spark.createDataFrame([(i, rng.normal(size=3).tolist()) for i in range(20)], vectors)
    items = spark.createDataFrame([(i, rng.normal(size=3).tolist()) for i in range(60)], vectors)
    seen = spark.createDataFrame([(u, i) for u in range(20) for i in range(u * 2)], "user_id long, item_id long")
    targets, pool = users.selectExpr("cast(id as long) user_id"), items.selectExpr("cast(id as long) item_id")
    def ranked(**how):
        rows = scoring.top_k_unseen(users, items, targets, pool, seen, 5, **how).collect()
        return sorted((r["user_id"], r["rank"], r["item_id"], round(r["score"], 9)) for r in rows)
    assert ranked(exclusion_block_size=50) == ranked()
