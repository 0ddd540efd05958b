"""Exact top-k inner-product search with vector-approximation files.

Components are whole numbers: ``floor(scale * x)``.  Vectors are dealt into blocks, and each block
of queries meets each block of candidates in one task.  There every candidate is first seen only as
a quantised cell, which bounds its score for all queries in one matrix product.  Exact vectors are
then read in the order of their bounds until no unread cell can still change the k best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELL = 2  # whole numbers per cell side
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192


def scaled(vector: Column, scale: int) -> Column:
    """Whole-number components; null where the vector is null, empty or holds null, NaN or infinity."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(vector) > 0) & usable,
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def block_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query: query ids, candidate ids, scores; ties to smaller ids."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    corner = (vectors // CELL * CELL).astype(float)
    above = (CELL - 1) * np.maximum(queries, 0).sum(axis=1)
    bound = queries.astype(float) @ corner.T + above[:, None]
    bound += np.abs(bound) * 1e-12  # of rounding, where numbers are huge
    todo, read, out = np.arange(len(queries)), 4 * k, []
    while len(todo):
        read = min(read, len(ids))
        near = np.argpartition(-bound[todo], read - 1, axis=1)[:, :read]
        near.sort(axis=1)
        score = np.einsum("qcd,qd->qc", vectors[near], queries[todo])
        own = ids[near] == query_ids[todo][:, None]
        rank = np.lexsort((near, -score, own), axis=1)[:, :k]
        best, own = np.take_along_axis(score, rank, 1), np.take_along_axis(own, rank, 1)
        if read == len(ids):
            sure = np.ones(len(todo), bool)
        else:
            unread = bound[todo]
            np.put_along_axis(unread, near, -np.inf, axis=1)
            sure = (unread.max(axis=1) < best[:, -1]) & ~own[:, -1]
        found = np.take_along_axis(near, rank, 1)[sure]
        keep = ~own[sure]
        out.append((np.repeat(query_ids[todo[sure]], keep.sum(axis=1)), ids[found][keep], best[sure][keep]))
        todo, read = todo[~sure], read * 4
    return tuple(np.concatenate(x) for x in zip(*out))


def top_k_inner_product(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                        id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, ``id_col``, score): each query's ``k`` best among all other rows.

    Vectors that are null, empty or hold null or non-finite components take no part; vectors only
    meet others of their own length.  Ids are unique integers.  A query with fewer than ``k`` others
    gets them all.
    """
    rows = (vectors.select(F.col(id_col).alias("_id"), scaled(F.col(vector_col), scale).alias("_v"),
                           is_query.alias("_query")).where("_v IS NOT NULL").withColumn("_size", F.size("_v")))
    n, n_queries = rows.agg(F.count("*"), F.count_if("_query")).first()
    sides = max(1, -(-n_queries // QUERY_BLOCK)), max(1, -(-n // CANDIDATE_BLOCK))

    def side(part: DataFrame, query: bool) -> DataFrame:
        own, other = ("_q", "_c") if query else ("_c", "_q")
        blocks = sides if query else sides[::-1]
        return (part.withColumn(own, F.pmod(F.xxhash64("_id"), F.lit(blocks[0])).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(blocks[1] - 1))))
                .select("_size", "_q", "_c", "_id", "_v", F.lit(query).alias("_query")))

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        asks = group["_query"].to_numpy(bool)
        columns = ["query_id", "vec", "score"]
        if not asks.any() or asks.all():
            return pd.DataFrame(columns=columns, dtype="int64")
        ids, data = group["_id"].to_numpy(), np.stack(group["_v"].to_numpy())
        return pd.DataFrame(dict(zip(columns, block_top_k(ids[asks], data[asks], ids[~asks], data[~asks], k))))

    found = (side(rows.where("_query"), True).unionByName(side(rows, False))
             .groupBy("_size", "_q", "_c").applyInPandas(search, "query_id long, vec long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    return top_k_inner_product(vectors, F.col("vec_id") % 20 == 0)
