"""Scoring with latent factors: predictions, error metrics and top-k recommendations.

Factor tables have the layout of a fitted model's ``userFactors`` / ``itemFactors``:
``(id, features array)``.  A prediction is the dot product of a user's and an item's vectors,
never clamped, and NaN when either side has no vector (a cold user or item).

Ranking every candidate of every user would mean one row per (user, item) pair.  Instead
:func:`top_k_unseen` works on blocks: users and items are hashed into blocks, each
(user block, item block) pair meets once in a co-grouped task, scores are matrix products
of a chunk of users with items that may still be among their best, and only each user's best ``k`` per item block leave the task.  A final
window keeps the best ``k`` of those per user.  Work per task is bounded by the block sizes,
not by the data, and a user with a huge history only carries the excluded ids that fall into
each item block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import dot
from cinerank.operators.ratings import baseline_rmse
from cinerank.session import reliable_checkpoint

RANKED_SCHEMA = "user_id long, rank int, item_id long, score double"
MIN_BLOCK_USERS = 64


def predict_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                  name: str = "prediction") -> DataFrame:
    """Add the factor prediction of each row's (user_id, item_id); NaN when either is unknown."""
    u = user_factors.select(F.col("id").cast("bigint").alias("user_id"),
                            F.col("features").alias("_uf"))
    i = item_factors.select(F.col("id").cast("bigint").alias("item_id"),
                            F.col("features").alias("_if"))
    joined = pairs.join(u, "user_id", "left").join(i, "item_id", "left")
    uf, itf = F.col("_uf").cast("array<double>"), F.col("_if").cast("array<double>")
    value = (F.when(F.col("_uf").isNull() | F.col("_if").isNull(), F.lit(float("nan")))
             .otherwise(dot(uf, itf)))
    return joined.withColumn(name, value).drop("_uf", "_if")


def join_actuals(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Pair one prediction per distinct (user, item) with every actual rating of that pair.

    ``predictions`` must hold each pair once, so d repeated ratings give d rows, not d squared.
    """
    return actuals.join(predictions.select("user_id", "item_id", "prediction"),
                        ["user_id", "item_id"], "inner")


def top_k(scored: DataFrame, k: int = 9, score: str = "prediction") -> DataFrame:
    """Each user's ``k`` highest finite scores as (user_id, rank, item_id, score).

    NaN sorts first in a descending Spark sort, so it is removed before ranking; ties go to the
    lower item id.  Spark plans the rank filter as a per-partition group limit before the
    shuffle.
    """
    finite = scored.where(is_scored(score))
    order = Window.partitionBy("user_id").orderBy(F.col(score).desc(), F.col("item_id").asc())
    return (finite.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("user_id", "rank", "item_id", F.col(score).alias("score")))


def is_scored(prediction: str = "prediction"):
    p = F.col(prediction)
    return p.isNotNull() & ~F.isnan(p) & (F.abs(p) < float("inf"))


def rmse(scored: DataFrame, prediction: str = "prediction", label: str = "rating") -> DataFrame:
    """Root mean squared error over rows with a finite prediction, with scored and cold counts.

    Every scored row counts once (repeated ratings count as often as they occur); the error is
    null when nothing can be scored.
    """
    ok = is_scored(prediction)
    err = F.when(ok, F.pow(F.col(prediction) - F.col(label), 2))
    return scored.agg(F.sqrt(F.avg(err)).alias("rmse"),
                      F.count_if(ok).alias("n_scored"),
                      F.count_if(~ok).alias("n_cold"))


def improvement(baseline: F.Column, model: F.Column) -> F.Column:
    """(baseline - model) / baseline * 100; null when the baseline error is 0 or either is null."""
    return F.when(baseline != 0, (baseline - model) / baseline * 100)


def evaluation_summary(test_scored: DataFrame, training: DataFrame,
                       prediction: str = "prediction") -> DataFrame:
    """One row: test RMSE with scored/cold counts, mean known rating, baseline RMSE, improvement.

    The model's metrics are one aggregate row, attached to the baseline row as a scalar
    subquery.
    """
    model = rmse(test_scored, prediction).select(F.struct("*").alias("m")).scalar()
    return (baseline_rmse(training)
            .select(model["rmse"].alias("test_rmse"), model["n_scored"].alias("n_scored"),
                    model["n_cold"].alias("n_cold"), "mean_rating", "baseline_rmse")
            .withColumn("improvement", improvement(F.col("baseline_rmse"), F.col("test_rmse"))))


def _block_count(n: int, block_size: int, at_least: int = 1) -> int:
    return max(at_least, math.ceil(n / block_size)) if n else 1


def _top_k_block(k: int, chunk: int, single: bool):
    """Per (user block, item block): find every user's best k items, exactly.

    No score is above the product of the two vectors' lengths.  Items are therefore taken from the
    longest vector down, and a user is done as soon as that product falls below the k-th best score.

    The user side carries two kinds of rows: factor rows (``features`` set) and exclusion rows
    (``excluded`` set, the user's excluded item ids of this item block).  Users are scored a
    chunk at a time, and so are their exclusions looked up, so memory is one chunk-by-block score
    matrix besides the rows themselves.  Everything the task runs is
    defined in here, so it ships to executors by value and needs only numpy and pandas there.
    """

    GROUP = 32  # columns to a group
    TILE = 1024  # items scored at a time

    def _top_k_rows(scores: np.ndarray, item_ids: np.ndarray, k: int):
        """Best ``k`` finite entries of every row of ``scores``, ties to the lower item id.

        Fully vectorised.  The k-th best of the maxima of column groups is a lower bound for each
        row's k-th value, and few entries reach it, so only those are sorted.  With fewer groups
        than places or many equal scores, a partial sort finds each row's k-th value, everything
        above it is kept, and among entries equal to it only the lowest columns (lowest item ids,
        as columns are in item order) fill the remaining places.  Returns (row, rank, column) arrays.
        """
        m, n = scores.shape
        take = min(k, n)
        if take == 0 or m == 0:
            empty = np.zeros(0, dtype=np.int64)
            return empty, empty.astype(np.int32), empty
        groups = n // GROUP
        if groups >= take:
            tops = scores[:, :groups * GROUP].reshape(m, GROUP, groups).max(axis=1)
            near = scores >= np.partition(tops, groups - take, axis=1)[:, groups - take, None]
            if np.count_nonzero(near) <= 8 * take * m:
                rows, cols = np.nonzero(near)
                order = np.lexsort((cols, -scores[rows, cols], rows))
                rows, cols = rows[order], cols[order]
                best = (np.arange(len(rows)) - np.searchsorted(rows, rows) < take) & np.isfinite(scores[rows, cols])
                rows, cols = rows[best], cols[best]
                return rows, (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(np.int32), cols
        if take < n:
            part = np.argpartition(-scores, take - 1, axis=1)[:, :take]
            kth = scores[np.arange(m)[:, None], part].min(axis=1)
        else:
            kth = scores.min(axis=1)
        above = scores > kth[:, None]
        equal = scores == kth[:, None]
        room = take - above.sum(axis=1)
        first_equal = equal & (np.cumsum(equal, axis=1) <= room[:, None])
        chosen = (above | first_equal) & np.isfinite(scores)
        rows, cols = np.nonzero(chosen)
        order = np.lexsort((item_ids[cols], -scores[rows, cols], rows))
        rows, cols = rows[order], cols[order]
        rank = (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(np.int32)
        return rows, rank, cols

    def empty() -> pd.DataFrame:
        return pd.DataFrame({"user_id": pd.Series([], dtype="int64"),
                             "rank": pd.Series([], dtype="int32"),
                             "item_id": pd.Series([], dtype="int64"),
                             "score": pd.Series([], dtype="float64")})

    def run(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return empty()
        has_vector = users["features"].notna()
        factors = users[has_vector]
        if factors.empty:
            return empty()
        item_ids = items["item_id"].to_numpy(dtype=np.int64)
        item_mat = np.stack(items["features"].to_numpy()).astype(np.float64)
        item_norm = np.nan_to_num(np.linalg.norm(item_mat, axis=1), nan=np.inf)
        longest = np.argsort(-item_norm, kind="stable")
        tiles = [longest[low:low + TILE] for low in range(0, len(longest), TILE)]
        reach = [item_norm[tile[0]] for tile in tiles]
        order = np.concatenate([tile[np.argsort(item_ids[tile], kind="stable")] for tile in tiles])
        item_ids, item_mat = item_ids[order], item_mat[order]
        user_ids = factors["user_id"].to_numpy(dtype=np.int64)
        user_mat = np.stack(factors["features"].to_numpy()).astype(np.float64)
        user_norm = np.linalg.norm(user_mat, axis=1)

        banned = users[~has_vector]
        ex_row = pd.Index(user_ids).get_indexer(banned["user_id"].to_numpy(dtype=np.int64))
        by_row = np.argsort(ex_row, kind="stable")
        ex_row, excluded = ex_row[by_row], banned["excluded"].to_numpy()[by_row]
        columns = pd.Index(item_ids)

        def chunk_best(start: int, stop: int):
            """Row, rank, column and score of the best ``k`` of some users."""
            lo, hi = np.searchsorted(ex_row, [start, stop])
            out_row = out_col = np.zeros(0, dtype=np.int64)
            if lo < hi:
                out_row = np.repeat(ex_row[lo:hi] - start, [len(x) for x in excluded[lo:hi]])
                out_col = columns.get_indexer(np.concatenate(excluded[lo:hi]))
                by_col = np.argsort(out_col, kind="stable")
                out_row, out_col = out_row[by_col], out_col[by_col]
            rows, rank, cols = _top_k_rows(np.zeros((0, 0)), item_ids, k)
            best = np.zeros(0)
            kth = np.full(stop - start, -np.inf)  # of the users who have k items already
            for number, longest in enumerate(reach):
                # scores may be rounded up to 32 bits
                most = user_norm[start:stop] * longest * (1 + 1e-6) + np.finfo(np.float32).tiny
                active = np.flatnonzero(~(most < kth))
                if not len(active):
                    break
                low, high = number * TILE, min((number + 1) * TILE, len(item_ids))
                scores = user_mat[start + active] @ item_mat[low:high].T
                if single:
                    scores = scores.astype(np.float32)
                a, b = np.searchsorted(out_col, [low, high])
                if a < b:
                    place = np.full(stop - start, -1)
                    place[active] = np.arange(len(active))
                    at = place[out_row[a:b]]
                    scores[at[at >= 0], out_col[a:b][at >= 0] - low] = -np.inf
                if np.isnan(scores.min()):
                    scores[np.isnan(scores)] = -np.inf
                r, _, c = _top_k_rows(scores, item_ids[low:high], k)
                rows, cols = np.concatenate([rows, active[r]]), np.concatenate([cols, c + low])
                best = np.concatenate([best, scores[r, c].astype(np.float64)])
                by_rank = np.lexsort((item_ids[cols], -best, rows))
                rows, cols, best = rows[by_rank], cols[by_rank], best[by_rank]
                rank = (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(np.int32)
                kept = rank <= k
                rows, rank, cols, best = rows[kept], rank[kept], cols[kept], best[kept]
                kth[rows[rank == k]] = best[rank == k]
            return rows, rank, cols, best

        parts = []
        for start in range(0, len(user_ids), chunk):
            rows, rank, cols, best = chunk_best(start, min(start + chunk, len(user_ids)))
            if len(rows):
                parts.append(pd.DataFrame({"user_id": user_ids[start + rows], "rank": rank,
                                           "item_id": item_ids[cols], "score": best}))
        return pd.concat(parts, ignore_index=True) if parts else empty()

    return run


def top_k_unseen(user_factors: DataFrame, item_factors: DataFrame, targets: DataFrame,
                 candidates: DataFrame, exclusions: DataFrame | None, k: int = 9,
                 user_block_size: int = 65536, item_block_size: int = 32768,
                 chunk: int = 512, single_precision: bool = False,
                 exclusion_block_size: int = 1 << 24) -> DataFrame:
    """Each target's ``k`` best candidate items it has not been excluded from, exactly.

    ``targets`` (user_id) are scored against ``candidates`` (item_id) that have a vector; pairs
    listed in ``exclusions`` (user_id, item_id) are skipped.  Rows come out as
    ``(user_id, rank, item_id, score)`` with rank 1..n, score not increasing, ties broken by
    the lower item id.  Users or items without a vector give no rows.

    ``single_precision`` rounds scores to 32-bit floats before they are ranked, for results that
    are stored that way: equal stored scores then are in item order.

    Block sizes bound task memory (one block of item vectors plus one chunk-by-block score
    matrix) and set the copying cost: every item vector goes to each user block and every user
    vector to each item block, so user blocks are made large -- user vectors are only streamed
    through in chunks -- to keep the number of item copies small.

    Shuffles: exclusions are reduced to one id set per (user, item block) map-side; factor
    rows and exclusion sets then meet the item blocks in a single co-group.  With one item
    block every user's list is final inside its task; otherwise a window merges the per-block
    lists (at most ``k`` rows per block per user).
    """
    spark = targets.sparkSession
    users = (user_factors.select(F.col("id").cast("bigint").alias("user_id"), "features")
             .join(targets.select("user_id").distinct(), "user_id", "left_semi"))
    items = (item_factors.select(F.col("id").cast("bigint").alias("item_id"), "features")
             .join(candidates.select(F.col("item_id").cast("bigint")).distinct(), "item_id",
                   "left_semi"))
    users, items = reliable_checkpoint(users), reliable_checkpoint(items)
    n_items = items.count()
    n_users = users.count()
    # enough user blocks to keep every core busy, but never blocks of a handful of users
    busy = min(spark.sparkContext.defaultParallelism, math.ceil(n_users / MIN_BLOCK_USERS))
    n_ib = _block_count(n_items, item_block_size)
    # long histories split user blocks further
    n_excluded = exclusions.count() if exclusions is not None else 0
    n_ub = _block_count(n_users, user_block_size, at_least=max(1, busy, math.ceil(n_excluded / exclusion_block_size)))
    ub = F.pmod(F.xxhash64("user_id"), F.lit(n_ub)).cast("int")
    ib = F.pmod(F.xxhash64("item_id"), F.lit(n_ib)).cast("int")

    user_rows = (users.withColumn("ub", ub)
                 .withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(n_ib - 1))))
                 .select("ub", "ib", "user_id", "features",
                         F.lit(None).cast("array<bigint>").alias("excluded")))
    if exclusions is not None:
        excluded = (exclusions.select("user_id", F.col("item_id").cast("bigint"))
                    .join(items.select("item_id"), "item_id", "left_semi")
                    .join(targets.select("user_id").distinct(), "user_id", "left_semi")
                    .withColumn("ib", ib)
                    .groupBy("user_id", "ib").agg(F.collect_set("item_id").alias("excluded"))
                    .select(ub.alias("ub"), "ib", "user_id",
                            F.lit(None).cast(users.schema["features"].dataType).alias("features"),
                            "excluded"))
        user_rows = user_rows.unionByName(excluded)
    item_rows = (items.withColumn("ib", ib)
                 .withColumn("ub", F.explode(F.sequence(F.lit(0), F.lit(n_ub - 1))))
                 .select("ub", "ib", "item_id", "features"))

    best_per_block = (user_rows.groupBy("ub", "ib")
                      .cogroup(item_rows.groupBy("ub", "ib"))
                      .applyInPandas(_top_k_block(k, chunk, single_precision), RANKED_SCHEMA))
    if n_ib == 1:
        return best_per_block.select("user_id", "rank", "item_id", "score")
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return (best_per_block.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("user_id", "rank", "item_id", "score"))
