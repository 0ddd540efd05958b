"""Hand-built rows for the behaviours that are easy to get wrong.

Every row, name and line here is made up for the tests; malformed lines are malformed on
purpose.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions.columns import rating_stamp
from cinerank.operators import catalog as CT
from cinerank.operators import ratings as R
from cinerank.operators import titles as TL
from cinerank.operators.scoring import improvement, rmse
from cinerank.session import shared_dir
from cinerank.sources import text
from cinerank.sources.tables import RATINGS, SCHEMAS

UTC = dt.timezone.utc


def ratings_df(spark, rows):
    return spark.createDataFrame(rows, RATINGS)


def fresh(spark, label):
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def test_malformed_rating_text_fails_the_read(spark):
    folder = fresh(spark, "bad-text")
    # the second line is deliberately malformed
    spark.createDataFrame([("1::2::3.5::10",), ("x::1::3::10",)], "line string") \
        .write.text(folder)
    with pytest.raises((PySparkException, Py4JJavaError)):
        text.read_rating_text(spark, folder).collect()


def test_title_lines_quotes_missing_genres_and_extra_fields(spark):
    lines = spark.createDataFrame(
        [(1, '2::"Quoted" Tale (2000)::Z'), (2, "4::NoGenre"), (3, "3::Two::Parts::G"),
         (4, "# comment"), (5, ""), (6, "abc::Title::G"), (7, "99999999999::Big::G"),
         (8, "  5 :: Spaced ::  A|B  ")], "line_no bigint, line string")
    parsed = TL.parse_title_lines(lines)
    got = {r["line_no"]: (r["item_id"], r["title"], r["genres"]) for r in parsed.titles.collect()}
    assert got == {1: (2, '"Quoted" Tale (2000)', "Z"), 2: (4, "NoGenre", None),
                   3: (3, "Two", "Parts"), 8: (5, "Spaced", "A|B")}
    assert sorted(r["line_no"] for r in parsed.quarantine.collect()) == [4, 5, 6, 7]


def test_later_title_line_wins(spark):
    lines = spark.createDataFrame([(1, "7::Old::A"), (9, "7::New"), (3, "8::Only::B")],
                                  "line_no bigint, line string")
    got = {r["item_id"]: (r["title"], r["genres"])
           for r in TL.unique_titles(TL.parse_title_lines(lines).titles).collect()}
    assert got == {7: ("New", None), 8: ("Only", "B")}


def test_positive_ratings_keep_only_real_scores(spark):
    df = ratings_df(spark, [(1, i, v, 1) for i, v in
                            enumerate([0.0, -1.0, float("nan"), None, 0.5, 8.0])])
    assert sorted(r["rating"] for r in R.positive_ratings(df).collect()) == [0.5, 8.0]


def test_split_by_timestamp_remainder(spark):
    stamps = [10, 15, 16, 17, 18, 19, -1]
    df = ratings_df(spark, [(1, i, 3.0, ts) for i, ts in enumerate(stamps)])
    got = [r["split"] for r in R.split_ratings(df).orderBy("item_id").collect()]
    assert got == ["train", "train", "validation", "validation", "test", "test", "train"]


def test_personal_rating_joins_train_whatever_its_stamp(spark):
    corpus = ratings_df(spark, [(1, 1, 4.0, 18)])
    personal = ratings_df(spark, [(2, 1, 5.0, 19), (2, 2, 0.0, 19)])
    rows = R.training_set(corpus, personal).where("source = 'personal'").collect()
    assert [(r["item_id"], r["split"]) for r in rows] == [(1, "train")]
    sizes = {r["split"]: r["n_rows"] for r in R.split_sizes(R.training_set(corpus, personal))
             .collect()}
    assert sizes == {"train": 1, "validation": 0, "test": 1}


def test_recent_listings_bound_is_strict_and_future_passes(spark):
    rows = [(1, 1, dt.datetime(2024, 1, 23, 23, 59, 59, tzinfo=UTC)),
            (2, 2, dt.datetime(2024, 1, 24, 0, 0, 0, tzinfo=UTC)),
            (3, 3, dt.datetime(2024, 2, 5, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "listing_id bigint, item_id bigint, created_at timestamp")
    got = sorted(r["listing_id"] for r in CT.recent_listings(df, "2024-01-30").collect())
    assert got == [2, 3]


def test_rmse_counts_every_row_and_skips_cold(spark):
    rows = [(1, i, 3.0, 4.0) for i in range(40)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, prediction double")
    assert rmse(df).first()["rmse"] == pytest.approx(1.0)
    rows = [(1, 1, 0.0, 3.0), (1, 2, 0.0, 4.0), (1, 3, 0.0, float("nan"))]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, prediction double")
    r = rmse(df).first()
    assert r["rmse"] == pytest.approx(math.sqrt(12.5))
    assert (r["n_scored"], r["n_cold"]) == (2, 1)


def test_improvement_is_null_for_a_zero_baseline(spark):
    df = spark.createDataFrame([(0.0, 1.0), (2.0, 1.0)], "b double, m double")
    got = [r[0] for r in df.select(improvement(F.col("b"), F.col("m"))).collect()]
    assert got == [None, 50.0]


def _forms(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["rating_forms"])


def _t(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


def test_rating_stamp_full_and_legacy(spark):
    ts = dt.datetime.fromtimestamp(1583078481.118, tz=UTC)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    r = df.select(rating_stamp("t").alias("s"), rating_stamp("t", legacy=True).alias("l")).first()
    assert (r["s"], r["l"]) == (1583078481, 583078481)


def test_removed_item_drops_from_the_results_page(spark):
    recs = spark.createDataFrame([(1, i, 1.0, f"t{i}") for i in range(1, 10)], SCHEMAS["rec_results"])
    catalog = spark.createDataFrame([(i, f"t{i}", None, None, None, None, f"p{i}")
                                     for i in range(1, 10)], SCHEMAS["catalog_entries"])
    listings = catalog.select(F.col("item_id").alias("listing_id"), "*",
                              F.current_timestamp().alias("created_at"))
    edits = spark.createDataFrame([(1, " Remove ", 4, None, None, None, None, None, None,
                                    _t(1))], SCHEMAS["catalog_edits"])
    change = CT.apply_catalog_edits(catalog, listings, edits)
    shown = CT.enrich_recommendations(recs, change.catalog)
    assert recs.count() == 9 and shown.count() == 8
    counts = CT.shown_result_counts(recs, change.catalog).first()
    assert (counts["n_stored"], counts["n_shown"]) == (9, 8)
    assert change.listings.where("item_id = 4").count() == 0


def test_new_listings_are_numbered_above_the_table_as_read(spark):
    catalog = spark.createDataFrame([(i, f"t{i}", None, None, None, None, None) for i in (1, 2)],
                                    SCHEMAS["catalog_entries"])
    listings = catalog.select(F.col("item_id").alias("listing_id"), "*",
                              F.current_timestamp().alias("created_at"))
    edits = spark.createDataFrame(
        [(1, "remove", 2, None, None, None, None, None, None, _t(1)),
         (2, "add", None, "new", None, None, None, None, None, _t(2))], SCHEMAS["catalog_edits"])
    change = CT.apply_catalog_edits(catalog, listings, edits)
    got = sorted((r["listing_id"], r["item_id"]) for r in change.listings.collect())
    assert got == [(1, 1), (3, 3)]


def test_additions_get_consecutive_ids_above_the_maximum(spark):
    catalog = spark.createDataFrame([(10, "a", None, None, None, None, None)],
                                    SCHEMAS["catalog_entries"])
    edits = spark.createDataFrame(
        [(e, a, None, f"n{e}", None, None, None, None, None, _t(1))
         for e, a in [(3, "add"), (1, "ADD "), (2, "update"), (7, "add")]],
        SCHEMAS["catalog_edits"])
    got = sorted((r["edit_id"], r["item_id"]) for r in CT.assign_item_ids(catalog, edits).collect())
    assert got == [(1, 11), (3, 12), (7, 13)]


def test_export_refuses_rows_with_nulls_and_round_trips(spark):
    df = ratings_df(spark, [(1, 2, 4.0, 10), (1, 3, None, 11), (1, 4, float("nan"), 12),
                            (1, 5, 3.5, None)])
    out = text.format_lines(df, ["user_id", "item_id", "rating", "ts"])
    assert sorted(r["line"] for r in out.lines.collect()) == ["1::2::4.0::10", "1::4::NaN::12"]
    assert out.refused.count() == 2
    back = text.parse_rating_strings(out.lines).collect()
    assert sorted((r["item_id"], str(r["rating"])) for r in back) == [(2, "4.0"), (4, "nan")]


def test_recommendation_lines_with_spaces_and_separator_in_title(spark):
    lines = spark.createDataFrame([(" 1 :: 2 :: 4.5 :: A::B ",)], "line string")
    r = text.parse_recommendation_lines(lines).first()
    assert (r["user_id"], r["item_id"], r["score"], r["title"]) == (1, 2, 4.5, "A::B")


def test_ingest_loads_each_file_once(spark):
    src, dest = fresh(spark, "src"), fresh(spark, "dest")
    spark.createDataFrame([("1::2::3.0::10",), ("1::3::4.0::11",)], "line string") \
        .coalesce(1).write.text(src)
    assert text.ingest_folder(spark, src, dest) == 1
    assert text.ingest_folder(spark, src, dest) == 0
    spark.createDataFrame([("2::2::5.0::12",)], "line string").coalesce(1) \
        .write.mode("append").text(src)
    assert text.ingest_folder(spark, src, dest) == 1
    got = spark.read.parquet(dest)
    assert got.count() == 3
    assert got.select("file_name").distinct().count() == 2


def test_corpus_profile_counts_each_defect(spark):
    rows = [(1, 1, 4.0, 10), (1, 1, 4.0, 10), (1, 1, 3.0, 12), (1, 2, None, 1),
            (1, 3, float("nan"), 1), (1, 4, 7.0, 1), (1, 5, 2.0, 1_700_000_000_000),
            (1, 6, 2.0, -5), (1, 7, 2.0, None)]
    got = {r["check"]: r["n"] for r in R.validate_rating_corpus(ratings_df(spark, rows)).collect()}
    assert got == {"null_rating": 1, "nan_rating": 1, "null_ts": 1, "off_scale": 1, "ms_ts": 1,
                   "negative_ts": 1, "exact_repeat": 1, "repeated_pair": 1, "n_rows": 9}


def test_types_of_the_declared_tables():
    assert SCHEMAS["rec_results"]["score"].dataType == T.FloatType()
    assert SCHEMAS["accounts"]["status"].dataType == T.IntegerType()


def test_title_file_read_keeps_the_later_line(spark):
    folder = fresh(spark, "titles")
    spark.createDataFrame([("1::First::A",), ("bad line",), ("1::Second",), ("2::Two::B",)],
                          "line string").coalesce(1).write.text(folder)
    parsed = TL.parse_title_lines(TL.read_title_file(spark, folder))
    got = {r["item_id"]: r["title"] for r in TL.unique_titles(parsed.titles).collect()}
    assert got == {1: "Second", 2: "Two"}
    assert parsed.quarantine.count() == 1


def test_top_k_drops_nan_and_breaks_ties_by_item(spark):
    from cinerank.operators.scoring import top_k
    rows = [(1, i, 2.0) for i in range(20, 8, -1)] + [(1, 99, float("nan"))]
    df = spark.createDataFrame(rows, "user_id long, item_id long, prediction double")
    got = [r["item_id"] for r in top_k(df, 9).orderBy("rank").collect()]
    assert got == list(range(9, 18))


def test_join_actuals_counts_repeats_once_each(spark):
    from cinerank.operators.scoring import join_actuals
    preds = spark.createDataFrame([(1, 2, 3.0)], "user_id long, item_id long, prediction double")
    actual = ratings_df(spark, [(1, 2, 4.0, 1), (1, 2, 4.0, 1), (1, 3, 1.0, 1)])
    assert join_actuals(preds, actual).count() == 2


def test_jdbc_reader_needs_bounds_with_a_partition_column(spark):
    from cinerank.sources.jdbc import read_jdbc
    # the URL is made up for the test; the call fails before any connection is tried
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:example://nowhere/db", "personal_ratings",
                  partition_column="user_id", num_partitions=4)


def test_splits_partition_the_usable_corpus(spark, base):
    from cinerank.sources.tables import Tables
    t = Tables(spark, base)
    training = R.training_set(t.user_ratings, t.personal_ratings).where("source = 'corpus'")
    usable = R.usable_ratings(t.user_ratings)
    assert training.count() == usable.count()
    assert training.select("split").distinct().count() == 3
    assert training.exceptAll(R.split_ratings(usable).withColumn("source", F.lit("corpus"))) \
        .count() == 0


def test_title_file_in_another_encoding(spark):
    folder = fresh(spark, "latin1").replace("file:", "")
    import os
    os.makedirs(folder)
    with open(os.path.join(folder, "titles.dat"), "wb") as fh:
        fh.write("7::Café Noël (1999)::Drama\n8::  Señor  ::Comedy\n".encode("latin-1"))
    parsed = TL.parse_title_lines(TL.read_title_file(spark, folder, encoding="ISO-8859-1"))
    got = {r["item_id"]: r["title"] for r in parsed.titles.collect()}
    assert got == {7: "Café Noël (1999)", 8: "Señor"}


def test_cold_start_report_sorts_no_held_out_rows(spark):
    """With few users new to the held-out splits, the join with them is a broadcast, however many others there are."""
    rows = spark.range(400_000).selectExpr("id % 200000 AS user_id", "id % 7 AS item_id",
                                           "IF(id < 200000, 'train', IF(id % 2 = 0, 'test', 'validation')) AS split")
    new = spark.createDataFrame([(-1, 3, "test"), (-1, 9, "test"), (None, 9, "validation"), (5, None, "test")], rows.schema)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    try:
        report = R.cold_start_report(rows.unionByName(new))
        got = {r["split"]: tuple(r)[1:] for r in report.collect()}
        plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {"validation": (100_001, 1, 1, 1), "test": (100_003, 2, 2, 3)}
    assert "SortMergeJoin" not in plan
