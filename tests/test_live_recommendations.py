"""The stream that answers rating forms, against plain NumPy, on made-up forms and item vectors."""

from __future__ import annotations

import datetime as dt
import math
import random
import uuid

import numpy as np
import pytest
from cinerank.session import shared_dir
from cinerank.sources import snapshots
from cinerank.sources.tables import SCHEMAS
from cinerank.streaming import live_recommendations as L

UTC = dt.timezone.utc
ITEMS = 40


@pytest.fixture(scope="module")
def factors():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(ITEMS, 3)).astype(np.float32)
    vectors[11] = vectors[10]  # equal scores
    return vectors


def _at(minute):
    return dt.datetime(2024, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=minute)


def _forms():
    rng = random.Random(1)
    odd = [0.0, float("nan"), None, -1.0, float("inf")]
    forms = []
    for i in range(60):
        n = rng.randrange(0, 6)
        items = [rng.choice([*range(ITEMS + 5), None]) for _ in range(n)]
        scores = [rng.choice([*[k / 2 for k in range(1, 11)], *odd]) for _ in range(n)]
        if i % 9 == 0:
            scores.append(3.0)  # arrays of unequal length
        forms.append((i, rng.randrange(15), items, scores, _at(rng.randrange(20)), _at(100 + i)))
    forms += [(*f[:5], _at(300 + f[0])) for f in forms[::7]]  # delivered again
    return forms + [(900, 77, [1, 2], [0.0, 0.0], _at(3), _at(500)), (901, 78, [3, 3, 4], [5.0, 5.0, 1.0], _at(3), _at(501)),
                    (902, 79, [4, 3, 3], [1.0, 5.0, 5.0], _at(3), _at(502))]


def _expected(forms, factors):
    latest = {}
    for f in forms:
        if len(f[2]) == len(f[3]) and (f[1] not in latest or (f[4], f[0]) >= (latest[f[1]][4], latest[f[1]][0])):
            latest[f[1]] = f
    out = {}
    for user, f in latest.items():
        rated = [(i, s) for i, s in zip(f[2], f[3]) if i is not None and s is not None and not math.isnan(s) and s > 0]
        used = [(i, s) for i, s in rated if i < ITEMS and math.isfinite(s)]
        if not used:
            continue
        y, r = factors[[i for i, _ in used]].astype(float), np.array([s for _, s in used])
        x = np.linalg.solve(y.T @ y + 0.1 * len(r) * np.eye(3), y.T @ r)
        score = (factors.astype(float) @ x).astype(np.float32)
        # items 0 to 34 have a title
        best = sorted((i for i in range(35) if i not in {i for i, _ in rated}), key=lambda i: (-score[i], i))[:9]
        out |= {(user, rank): (i, float(score[i]), f"title {i}", f[0]) for rank, i in enumerate(best, 1)}
    return out


def _same(got, want):
    assert set(got) == set(want)
    for key, (item, score, title, form) in want.items():
        assert got[key][0] == item and got[key][2:] == (title, form) and got[key][1] == pytest.approx(score, rel=1e-5, abs=1e-6)


def _current(spark, out):
    rows = L.current_recommendations(spark, out).collect()
    return {(r["user_id"], r["rank"]): tuple(r)[2:] for r in rows}


def test_answers_survive_restarts_replays_and_merges(spark, factors):
    forms = _forms()
    root = f"{shared_dir(spark)}/live-{uuid.uuid4().hex}"
    landing, out = f"{root}/landing", f"{root}/out"
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(factors)], "id int, features array<float>")
    titles = spark.createDataFrame([(i, f"title {i}") for i in range(35)], "item_id int, title string")
    random.Random(3).shuffle(forms)
    for part in range(4):
        spark.createDataFrame(forms[part::4], SCHEMAS["rating_forms"]).coalesce(1).write.mode("append").parquet(landing)
        if part % 2:
            # a later start keeps the model of the first
            model = table if part == 1 else table.limit(3)
            L.start_live_recommendations(spark, landing, model, titles, out, f"{root}/checkpoint",
                                         max_files_per_trigger=1, merge_every=3).awaitTermination()
    want = _expected(forms, factors)
    assert not any(user == 77 for user, _ in want)
    _same(_current(spark, out), want)
    assert {r["submission_id"] for r in L.rejected_forms(spark, out).collect()} == {f[0] for f in forms if len(f[2]) != len(f[3])}
    got = _current(spark, out)
    # equal ratings in another order: equal items and scores
    assert [got[78, k][0] for k in range(1, 10)] == [got[79, k][0] for k in range(1, 10)]
    # everything once more, as after a lost checkpoint
    L.start_live_recommendations(spark, landing, table, titles, out, f"{root}/other").awaitTermination()
    _same(_current(spark, out), want)


def test_merging_changes_no_row_and_hides_no_later_version(spark):
    root = f"{shared_dir(spark)}/merge-{uuid.uuid4().hex}"
    for i in range(5):
        snapshots.publish(spark, root, {"t": spark.createDataFrame([(i,)], "x int")})
    before = snapshots.read_all(spark, root, "t", "x int")
    snapshots.merge_versions(spark, root, "t", "x int")
    assert sorted(r["x"] for r in before.collect()) == list(range(5))  # planned before the merge
    assert len(snapshots.read_all(spark, root, "t", "x int").inputFiles()) < 5
    # a merge that never finished is passed over
    before.write.parquet(f"{root}/t/merged-00000009-x")
    fs, path = snapshots._fs(spark, f"{root}/t/merged-00000009-x/_SUCCESS")
    fs.delete(path, False)
    snapshots.publish(spark, root, {"t": spark.createDataFrame([(5,)], "x int")})
    assert sorted(r["x"] for r in snapshots.read_all(spark, root, "t", "x int").collect()) == list(range(6))
