"""Scorers against brute force, and properties of fitted and tuned models."""

from __future__ import annotations

import os
import time
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cinerank.operators.scoring import _top_k_block, predict_pairs, top_k_unseen
from cinerank.plans.titles import title_lookup
from cinerank.sources.tables import RATINGS, Tables


def _factors(spark, ids, rng, rank=3):
    # quantised values so that exact score ties occur
    rows = [(int(i), [float(x) for x in rng.integers(-3, 4, rank) / 4]) for i in ids]
    return spark.createDataFrame(rows, "id bigint, features array<double>")


def test_blocked_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    users, items = list(range(1, 61)), list(range(100, 400))
    uf = _factors(spark, users[:-5], rng)          # the last five users have no vector
    itf = _factors(spark, items[:-20], rng)        # the last twenty items have no vector
    excl = [(int(u), int(i)) for u in users for i in rng.choice(items, 30, replace=False)]
    excl += [(1, i) for i in items[:-25]]          # user 1 may only get five items
    targets = spark.createDataFrame([(u,) for u in users], "user_id bigint")
    cands = spark.createDataFrame([(i,) for i in items], "item_id bigint")
    ex = spark.createDataFrame(excl, "user_id bigint, item_id bigint")
    got = top_k_unseen(uf, itf, targets, cands, ex, k=9, user_block_size=7, item_block_size=40,
                       chunk=3).collect()
    got = sorted((r["user_id"], r["rank"], r["item_id"], r["score"]) for r in got)

    uvec = {r["id"]: np.array(r["features"]) for r in uf.collect()}
    ivec = {r["id"]: np.array(r["features"]) for r in itf.collect()}
    banned = set(excl)
    want = []
    for u in users:
        if u not in uvec:
            continue
        scored = [(-float(uvec[u] @ ivec[i]), i) for i in items
                  if i in ivec and (u, i) not in banned]
        for rank, (neg, i) in enumerate(sorted(scored)[:9], 1):
            want.append((u, rank, i, -neg))
    assert got == want
    assert max(rank for user, rank, _item, _score in got if user == 1) <= 5


def test_predictions_are_nan_when_a_side_is_unknown(spark):
    uf = spark.createDataFrame([(1, [1.0, 2.0])], "id bigint, features array<double>")
    itf = spark.createDataFrame([(5, [0.5, 0.25])], "id bigint, features array<double>")
    pairs = spark.createDataFrame([(1, 5), (1, 6), (2, 5)], "user_id bigint, item_id bigint")
    got = {(r["user_id"], r["item_id"]): r["prediction"]
           for r in predict_pairs(pairs, uf, itf).collect()}
    assert got[(1, 5)] == 1.0
    assert np.isnan(got[(1, 6)]) and np.isnan(got[(2, 5)])


def _low_rank_ratings(spark, n_users=40, n_items=25, seed=3):
    rng = np.random.default_rng(seed)
    u, v = rng.normal(size=(n_users, 2)), rng.normal(size=(n_items, 2))
    rows = []
    for a in range(n_users):
        for b in rng.choice(n_items, 12, replace=False):
            rows.append((a + 1, int(b) + 1, float(np.clip(3 + u[a] @ v[b], 0.5, 5)),
                         int(rng.integers(0, 10**6))))
    rows += rows[:15]                               # repeated (user, item) rows all count
    return spark.createDataFrame(rows, RATINGS)


def test_all_raters_recommendations_obey_the_laws(spark):
    from cinerank.plans.recommend import recommend_all_raters
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, base)
    rows = recommend_all_raters(spark, base).collect()
    rated = {(r["user_id"], r["item_id"])
             for r in t.user_ratings.select("user_id", "item_id").distinct().collect()}
    titled_ids = {r["item_id"] for r in title_lookup(spark, base).collect()}
    per_user: dict[int, list] = {}
    for r in rows:
        per_user.setdefault(r["user_id"], []).append(r)
        assert (r["user_id"], r["item_id"]) not in rated
        assert r["item_id"] in titled_ids and not np.isnan(r["score"])
    assert per_user
    for recs in per_user.values():
        recs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in recs] == list(range(1, len(recs) + 1)) and len(recs) <= 9
        assert all(a["score"] >= b["score"] for a, b in zip(recs, recs[1:]))


def test_exclusions_are_looked_up_a_chunk_of_users_at_a_time():
    users, items = range(200), np.arange(2000)
    factors = pd.DataFrame({"user_id": users, "features": [[1.0]] * 200, "excluded": None})
    excluded = pd.DataFrame({"user_id": users, "features": None, "excluded": [items[u:u + 1800] for u in users]})
    rows = pd.concat([factors, excluded], ignore_index=True)
    candidates = pd.DataFrame({"item_id": items, "features": [[float(i)] for i in items]})
    tracemalloc.start()
    best = _top_k_block(1, 10, False)(rows, candidates)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert best["item_id"].tolist() == [1999] * 200
    assert peak < 4 << 20  # 360,000 exclusions as rows and columns take more


def test_only_items_that_may_be_among_the_best_are_scored():
    rng = np.random.default_rng(5)
    users, items = rng.normal(size=(500, 4)), rng.normal(size=(20000, 4)) * rng.random((20000, 1)) ** 4
    rows = pd.DataFrame({"user_id": range(500), "features": list(users), "excluded": None})
    candidates = pd.DataFrame({"item_id": range(20000), "features": list(items)})
    tracemalloc.start()
    best = _top_k_block(3, 500, False)(rows, candidates)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = np.argsort(-(users @ items.T), axis=1)[:, :3]
    assert best.sort_values(["user_id", "rank"])["item_id"].tolist() == expected.ravel().tolist()
    assert peak < 32 << 20  # all scores of these users take 80 MB
