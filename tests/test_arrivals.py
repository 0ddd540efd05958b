"""New arrivals by shared people, with blocks and slices far smaller than the data."""

import random

import pytest

from cinerank.operators.arrivals import arrivals_by_people


def _best(ratings, catalog, recent, k):
    cast = {i: {d, *actors.split(",")} for i, d, actors in catalog}
    found = set()
    for user in {u for u, _, _ in ratings}:
        liked = {i for u, i, r in ratings if u == user and r >= 4 and i in cast}
        rated = {i for u, i, _ in ratings if u == user}
        offers = [(sum(bool(cast[i] & {d, *actors.split(",")}) for i in liked), listing, item)
                  for listing, item, _, d, actors in recent if item not in rated]
        best = sorted((o for o in offers if o[0]), reverse=True)[:k]
        found |= {(user, pos, listing, item, f"T{item}", n) for pos, (n, listing, item) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("sizes", [(7, 3, 5), (1000, 1000, 5), (1000, 1000, 1 << 21)])
def test_matches_counted_in_small_blocks_give_every_users_best_arrivals(spark, sizes):
    rng = random.Random(3)
    names = [f"P{n}" for n in range(6)]
    catalog = [(i, rng.choice(names), ",".join(rng.sample(names, 2))) for i in range(1, 25)]
    recent = [(100 + n, item, f"T{item}", rng.choice(names), rng.choice(names)) for n, item in enumerate(range(20, 32))]
    ratings = [(rng.randint(1, 9), rng.randint(1, 31), float(rng.randint(1, 5))) for _ in range(150)]
    ratings += [(10, i, 5.0) for i in range(1, 20)] * 2
    likes, arrivals, pairs = sizes
    got = arrivals_by_people(
        spark.createDataFrame(ratings, "user_id long, item_id long, rating double"),
        spark.createDataFrame(catalog, "item_id long, director string, lead_actors string"),
        spark.createDataFrame(recent, "listing_id long, item_id long, title string, director string, lead_actors string"),
        k=4, block_likes=likes, block_arrivals=arrivals, pairs_at_once=pairs)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _best(ratings, catalog, recent, 4)
