"""Which items a rating form should show, so that as many people as possible know enough of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import reliable_checkpoint

PICKS_SCHEMA = "pick_no int, item_id long, n_users long, n_served long"


def items_worth_asking(known: DataFrame, candidates: DataFrame, picks: int = 20, enough: int = 4,
                       shortlist: int = 1000) -> DataFrame:
    """Pick items one after another: each time the one known to most users not served yet.

    ``known`` (user_id, item_id) says who knows what, ``candidates`` (item_id) what may be picked;
    repeats don't count.  A user is served once they know ``enough`` picked items.  Ties go to the
    lower item id.  Picking ends early when no user left knows another candidate.  Returns
    (pick_no, item_id, n_users, n_served): users left who knew the item before the pick, and users
    served after it.

    An item's count of users left only falls.  So the search keeps to the ``shortlist`` best-known
    items while its winner beats the first count of every other item, and takes in more once it
    doesn't.  Each user's shortlisted items are gathered once; a pick then is one pass over them, of
    which only a count per item is shuffled.
    """
    pairs = reliable_checkpoint(known.join(candidates.select("item_id").distinct(), "item_id", "left_semi")
                                .select("user_id", "item_id").distinct())
    counts = reliable_checkpoint(pairs.groupBy("item_id").agg(F.count("*").alias("n")))
    order = [F.col("n").desc(), F.col("item_id")]
    users, others = None, 0
    found: list[tuple[int, int]] = []
    while len(found) < picks:
        if users is None:
            short = counts.orderBy(*order).limit(shortlist)
            rest = counts.orderBy(*order).offset(shortlist).limit(1).first()
            others = rest["n"] if rest else 0
            users = reliable_checkpoint(pairs.join(short.select("item_id"), "item_id", "left_semi")
                                        .groupBy("user_id").agg(F.collect_set("item_id").alias("items")))
        picked = F.array(*[F.lit(item) for item, _ in found]).cast("array<bigint>")
        best = (users.where(F.size(F.array_intersect("items", picked)) < enough)
                .select(F.explode(F.array_except("items", picked)).alias("item_id"))
                .groupBy("item_id").agg(F.count("*").alias("n")).orderBy(*order).first())
        if others and (best is None or best["n"] <= others):
            users, shortlist = None, shortlist * 4
            continue
        if best is None:
            break
        found.append((best["item_id"], best["n"]))
    spark = known.sparkSession
    if not found:
        return spark.createDataFrame([], PICKS_SCHEMA)
    picked = F.array(*[F.lit(item) for item, _ in found]).cast("array<bigint>")
    places = F.array_sort(F.transform(F.array_intersect("items", picked), lambda x: F.array_position(picked, x)))
    served = {row["at"]: row["n"] for row in users.select(F.get(places, F.lit(enough - 1)).alias("at"))
              .where("at IS NOT NULL").groupBy("at").agg(F.count("*").alias("n")).collect()}
    rows = [(no, item, n, sum(served.get(i, 0) for i in range(1, no + 1))) for no, (item, n) in enumerate(found, 1)]
    return spark.createDataFrame(rows, PICKS_SCHEMA)
