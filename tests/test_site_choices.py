"""Form items, title matching, reasons, model aging and the nightly job against their definitions."""

from __future__ import annotations

import math
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F
from cinerank.operators.asking import items_worth_asking
from cinerank.operators.title_match import match_titles
from cinerank.plans import recommend


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _greedy(known, candidates, picks, enough):
    rows, picked = [], []
    who = {i: {u for u, j in known if j == i} for i in candidates}
    served = set()
    while len(picked) < picks:
        counts = {i: len(who[i] - served) for i in who if i not in picked}
        best = min(counts, key=lambda i: (-counts[i], i), default=None)
        if best is None or not counts[best]:
            break
        picked.append(best)
        served = {u for u, _ in known if sum(u in who[i] for i in picked) >= enough}
        rows.append((len(picked), best, counts[best], len(served)))
    return rows


@pytest.mark.parametrize("shortlist", [3, 1000])
def test_items_worth_asking_equals_plain_greedy(spark, shortlist):
    rng = random.Random(5)
    known = [(rng.randrange(60), min(int(rng.expovariate(0.15)), 29)) for _ in range(500)]
    candidates = [i for i in range(32) if i % 7]
    got = items_worth_asking(spark.createDataFrame(known, "user_id long, item_id long"),
                             spark.createDataFrame([(i,) for i in candidates * 2], "item_id long"),
                             picks=12, enough=3, shortlist=shortlist)
    assert [tuple(r) for r in got.orderBy("pick_no").collect()] == _greedy(set(known), candidates, 12, 3)


def test_items_worth_asking_stops_when_nobody_is_left(spark):
    known = spark.createDataFrame([(1, 1), (1, 2), (2, 9)], "user_id long, item_id long")
    items = spark.createDataFrame([(1,), (2,), (3,)], "item_id long")
    assert [tuple(r) for r in items_worth_asking(known, items, enough=1).collect()] == [(1, 1, 1, 1)]
    assert items_worth_asking(known.limit(0), items).collect() == []


def test_titles_match_by_words(spark):
    entries = spark.createDataFrame(
        [(1, "The Big, Red House!"), (1, "The Big, Red House!"), (2, "house red BIG the"), (3, "Étude no 5"),
         (4, "..."), (5, None), (6, "One two three four five"), (7, "Nothing alike")], "item_id long, title string")
    titles = spark.createDataFrame(
        [(2, "the big red house"), (1, "the big red house house"), (3, "Other"), (8, "étude NO. 5"),
         (9, "one two three four"), (10, "")], "item_id int, title string")
    got = {(r["item_id"], r["own_title"], r["match_id"], r["similarity"]) for r in match_titles(entries, titles).collect()}
    assert got == {(1, "the big red house house", 1, 1.0), (2, "the big red house", 2, 1.0), (3, "Other", 8, 1.0),
                   (6, None, 9, 0.8), (7, None, None, None)}


def test_reasons_add_up_to_the_score(spark, small):
    rows = recommend.recommendation_reasons(spark, small).collect()
    parts = {}
    for r in rows:
        parts.setdefault((r["user_id"], r["rank"]), []).append(r)
    assert parts
    liked = {(r[0], r[1]) for r in recommend._training(spark, small).where("split = 'train'")
             .select("user_id", "item_id").collect()}
    for found in parts.values():
        found.sort(key=lambda r: r["reason_no"])
        assert [r["reason_no"] for r in found] == list(range(1, len(found) + 1)) and len(found) <= 3
        shares = [r["contribution"] for r in found]
        assert shares == sorted(shares, reverse=True) and shares[-1] > 0
        assert math.isclose(sum(shares) + found[0]["rest"], found[0]["score"], rel_tol=1e-3)
        assert all((r["user_id"], r["reason_id"]) in liked for r in found)
