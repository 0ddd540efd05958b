"""Hot keys: one user and one item each hold a third of the corpus.

The corpus is generated by the test (made-up rows): user 1 rates in every third row and item 1
appears in another third; there are exact repeats, a hot repeated pair, NaN and nulls.  The
corpus jobs must give the same answers as DuckDB, and the blocked scorer must rank the hot
user exactly.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators.scoring import top_k_unseen
from cinerank.plans import corpus, titles
from cinerank.session import shared_dir
from conftest import assert_same_rows

N = 240_000


@pytest.fixture(scope="module")
def skewed(spark):
    base = f"{shared_dir(spark)}/skewed-{uuid.uuid4().hex}".replace("file:", "")
    i = F.col("id")
    ratings = spark.range(N).select(
        F.when(i % 3 == 0, F.lit(1)).otherwise(i % 4001 + 2).alias("user_id"),
        F.when(i % 3 == 1, F.lit(1)).otherwise(i % 613 + 2).alias("item_id"),
        F.when(i % 997 == 0, F.lit(float("nan"))).when(i % 1009 == 0, F.lit(None))
        .otherwise((i % 10 + 1) / 2).cast("double").alias("rating"),
        F.when(i % 1013 == 0, F.lit(None)).otherwise(1_500_000_000 + (i % 50_000) * 37)
        .cast("bigint").alias("ts"))
    hot_pair = spark.range(N // 3).select(F.lit(7).cast("bigint").alias("user_id"),
                                          F.lit(9).cast("bigint").alias("item_id"),
                                          F.lit(4.0).alias("rating"),
                                          F.lit(1_600_000_000).cast("bigint").alias("ts"))
    ratings.unionByName(hot_pair).repartition(12).write.parquet(f"{base}/user_ratings.parquet")
    spark.createDataFrame([(1, 5, 4.0, 1), (1, 6, 0.0, 1), (2, 5, 3.0, 1)],
                          "user_id bigint, item_id bigint, rating double, ts bigint") \
        .write.parquet(f"{base}/personal_ratings.parquet")
    spark.createDataFrame([(n, f"{n}::Title {n}::G") for n in range(1, 700)],
                          "line_no bigint, line string").write.parquet(f"{base}/title_lines.parquet")
    return base


JOBS = [
    (corpus.rating_stats, corpus.RATING_STATS_SQL),
    (corpus.validate_rating_corpus, corpus.VALIDATE_RATING_CORPUS_SQL),
    (corpus.duplicate_rating_pairs, corpus.DUPLICATE_RATING_PAIRS_SQL),
    (corpus.cold_start_report, corpus.COLD_START_REPORT_SQL),
    (corpus.baseline_rmse, corpus.BASELINE_RMSE_SQL),
    (corpus.item_rating_summary, corpus.ITEM_RATING_SUMMARY_SQL),
    (corpus.rating_activity_by_month, corpus.RATING_ACTIVITY_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_corpus_jobs_under_hot_keys(spark, skewed, job, sql):
    assert_same_rows(job(spark, skewed), sql, skewed)


def test_hot_user_ranked_exactly(spark, skewed):
    rng = np.random.default_rng(5)
    corpus_rows = spark.read.parquet(os.path.join(skewed, "user_ratings.parquet"))
    users = [1, 2, 3]
    items = list(range(1, 700))
    uf = spark.createDataFrame([(u, [float(x) for x in rng.integers(-4, 5, 3) / 4]) for u in users],
                               "id bigint, features array<double>")
    itf = spark.createDataFrame([(i, [float(x) for x in rng.integers(-4, 5, 3) / 4]) for i in items],
                                "id bigint, features array<double>")
    targets = spark.createDataFrame([(u,) for u in users], "user_id bigint")
    cands = titles.title_lookup(spark, skewed).select("item_id")
    got = top_k_unseen(uf, itf, targets, cands, corpus_rows.select("user_id", "item_id"), k=9,
                       item_block_size=100).collect()
    seen = {(r["user_id"], r["item_id"]) for r in corpus_rows.where(F.col("user_id").isin(users))
            .select("user_id", "item_id").distinct().collect()}
    uvec = {r["id"]: np.array(r["features"]) for r in uf.collect()}
    ivec = {r["id"]: np.array(r["features"]) for r in itf.collect()}
    want = []
    for u in users:
        scored = sorted((-float(uvec[u] @ ivec[i]), i) for i in items if (u, i) not in seen)
        want += [(u, rank, i) for rank, (_, i) in enumerate(scored[:9], 1)]
    assert sorted((r["user_id"], r["rank"], r["item_id"]) for r in got) == sorted(want)
