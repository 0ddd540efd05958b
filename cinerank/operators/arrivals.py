"""New arrivals for each user, by the people they share with items the user likes."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import trimmed
from cinerank.session import reliable_checkpoint


def people(rows: DataFrame, *keep: str) -> DataFrame:
    """Distinct (``keep``, person): the director and every lead actor, trimmed, never empty."""
    names = F.concat(F.array("director"), F.coalesce(F.split("lead_actors", ","), F.array().cast("array<string>")))
    return (rows.select(*keep, F.explode(names).alias("person")).withColumn("person", trimmed("person"))
            .where("person != ''").distinct())


def _best_in_block(k: int, pairs_at_once: int):
    """Per (user block, arrival block): count each user's liked items per arrival, keep the best ``k``.

    User rows are likes, with the item's people, or items seen among the arrivals, without any.
    Likes meet arrivals a slice at a time, so memory does not grow with the number of matches.
    """

    def run(rows: pd.DataFrame, arrivals: pd.DataFrame) -> pd.DataFrame:
        liked = rows[rows["people"].notna()].drop_duplicates(["user_id", "item_id"]).sort_values("user_id")
        found = [pd.DataFrame({c: np.zeros(0, np.int64) for c in ("user_id", "pos", "listing_id", "item_id", "n_liked")})]
        if liked.empty or arrivals.empty:
            return found[0]
        arrivals = arrivals.sort_values("listing_id")
        size = len(arrivals)
        who = np.concatenate(arrivals["people"].to_numpy())
        place = np.repeat(np.arange(size), arrivals["people"].str.len())
        by_person = np.argsort(who, kind="stable")
        who, place = who[by_person], place[by_person]

        user_ids, user = np.unique(liked["user_id"].to_numpy(), return_inverse=True)
        persons = np.concatenate(liked["people"].to_numpy())
        ends = np.cumsum(liked["people"].str.len().to_numpy())  # of each like's persons
        first = np.searchsorted(who, persons)
        n_places = np.searchsorted(who, persons, side="right") - first
        matches = np.cumsum(n_places)[ends - 1]  # up to and with each like
        seen = rows[rows["people"].isna()]
        seen_user = pd.Index(user_ids).get_indexer(seen["user_id"])
        seen = np.unique((seen_user * size + pd.Index(arrivals["item_id"]).get_indexer(seen["item_id"]))[seen_user >= 0])

        def counts(low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
            """(user * size + place, liked items) for the likes from ``low`` to ``high``."""
            start, stop = ends[low - 1] if low else 0, ends[high - 1]
            n = n_places[start:stop]
            at = np.repeat(first[start:stop] - np.cumsum(n) + n, n) + np.arange(n.sum())
            like = np.repeat(np.repeat(np.arange(low, high), np.diff(ends[low:high], prepend=start)), n)
            pairs = np.sort(like * size + place[at])
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]  # an item counts once, however many people match
            keys = np.sort(user[pairs // size] * size + pairs % size)
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            return keys[starts], np.diff(starts, append=len(keys))

        def upto(low: int, last: int) -> int:
            return min(last, max(low + 1, int(np.searchsorted(matches, (matches[low - 1] if low else 0) + pairs_at_once, side="right"))))

        low = 0
        while low < len(liked):
            high = upto(low, len(liked))
            whole = int(np.searchsorted(user, user[high - 1]))  # where the last user begins
            if high < len(liked) and user[high] == user[high - 1]:
                high = whole if whole > low else int(np.searchsorted(user, user[low], side="right"))
            keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
            while low < high:  # more than once only for a user with very many matches
                stop = upto(low, high)
                more, n_more = counts(low, stop)
                if len(keys):
                    more, at = np.unique(np.concatenate([keys, more]), return_inverse=True)
                    n_more = np.bincount(at, np.concatenate([n, n_more])).astype(np.int64)
                keys, n, low = more, n_more, stop
            at = np.searchsorted(keys, seen)
            known = at < len(keys)
            known[known] = keys[at[known]] == seen[known]
            keys, n = np.delete(keys, at[known]), np.delete(n, at[known])
            if not len(keys):
                continue
            base, most = keys[0] // size, n.max()
            # one number per offer sorts by user, falling count and falling listing id
            offers = np.sort(((keys // size - base) * (most + 1) + most - n) * size + size - 1 - keys % size)
            owner = offers // size // (most + 1)
            begin = np.flatnonzero(np.diff(owner, prepend=-1))
            pos = np.arange(len(offers)) - np.repeat(begin, np.diff(begin, append=len(offers))) + 1
            offers, owner, pos = offers[pos <= k], owner[pos <= k], pos[pos <= k]
            best = arrivals.iloc[size - 1 - offers % size]
            found.append(pd.DataFrame({"user_id": user_ids[owner + base], "pos": pos,
                                       "listing_id": best["listing_id"].to_numpy(), "item_id": best["item_id"].to_numpy(),
                                       "n_liked": most - offers // size % (most + 1)}))
        return pd.concat(found, ignore_index=True)

    return run


def arrivals_by_people(ratings: DataFrame, catalog: DataFrame, recent: DataFrame, k: int = 5,
                       liked_from: float = 4.0, block_likes: int = 1 << 18, block_arrivals: int = 1 << 15,
                       pairs_at_once: int = 1 << 21) -> DataFrame:
    """Each user's ``k`` recent listings that share a person with most items the user likes.

    An item counts once per arrival however many people they share.  Arrivals that the user has
    rated in any way are left out.  Likes and arrivals that share a person are far more than
    either, so they are matched and counted inside the tasks: only likes, with their items'
    people, and each user's best arrivals are shuffled.
    """
    rated = ratings.where("user_id IS NOT NULL AND item_id IS NOT NULL")
    likes = rated.where((F.col("rating") >= liked_from) & ~F.isnan("rating")).select("user_id", "item_id")
    latest = F.max_by(F.struct("listing_id", "title", "director", "lead_actors"), "listing_id")
    arrivals = reliable_checkpoint(recent.where("item_id IS NOT NULL").groupBy("item_id").agg(latest.alias("l"))
                                   .select("item_id", "l.*"))
    starring = people(arrivals, "item_id", "listing_id")
    numbers = reliable_checkpoint(starring.select("person").distinct().withColumn("no", F.monotonically_increasing_id()))
    users = max(1, math.ceil(likes.count() / block_likes), ratings.sparkSession.sparkContext.defaultParallelism)
    blocks = max(1, math.ceil(arrivals.count() / block_arrivals))
    ub = F.pmod(F.xxhash64("user_id"), F.lit(users)).cast("int").alias("ub")
    ab = F.pmod(F.xxhash64("listing_id"), F.lit(blocks)).cast("int").alias("ab")

    known = (people(catalog, "item_id").join(numbers, "person").groupBy("item_id")
             .agg(F.collect_list("no").alias("people")))
    liked = likes.join(known, "item_id").select(
        ub, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("ab"), "user_id", "item_id", "people")
    seen = (rated.select("user_id", "item_id").join(arrivals.select("item_id", "listing_id"), "item_id")
            .select(ub, ab, "user_id", "item_id", F.lit(None).cast("array<bigint>").alias("people")))
    offered = (starring.join(numbers, "person").groupBy("item_id", "listing_id").agg(F.collect_list("no").alias("people"))
               .select(F.explode(F.sequence(F.lit(0), F.lit(users - 1))).alias("ub"), ab, "item_id", "listing_id", "people"))
    best = (liked.unionByName(seen).groupBy("ub", "ab").cogroup(offered.groupBy("ub", "ab"))
            .applyInPandas(_best_in_block(k, pairs_at_once), "user_id long, pos int, listing_id long, item_id long, n_liked long"))
    if blocks > 1:
        order = Window.partitionBy("user_id").orderBy(F.desc("n_liked"), F.desc("listing_id"))
        best = best.withColumn("pos", F.row_number().over(order).cast("int")).where(F.col("pos") <= k)
    return (best.join(arrivals.select("item_id", "title"), "item_id")
            .select("user_id", "pos", "listing_id", "item_id", "title", "n_liked"))
