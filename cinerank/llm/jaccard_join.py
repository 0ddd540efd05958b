"""Near-duplicate documents: a Jaccard join of word-shingle sets with signature trees.

Two documents link when their sets of ``shingle_words``-word shingles have a Jaccard similarity of
``threshold`` percent or more.  Links are found in these steps:

1. Documents with the same set become one representative.
2. Representatives that share a band of min-hashes fall into one candidate cluster.  A pair just at
   80 % shares no band with a probability of about 1e-9; more similar pairs, less.
3. In each cluster everything is compared with the smallest document.  Where that already links
   all of it, the cluster is done, whatever its size.
4. What is left is compared in blocks.  Each block is a signature tree: nodes hold the OR of their
   sets' bitmaps and the range of their sizes.  Two trees are walked together, dropping node pairs
   whose largest possible overlap is too small, and node pairs that are linked already.

All links that steps 3 and 4 report are checked on the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.keyfilter import flag_members, key_bitmap
from cinerank.llm.words import RunHashes, mix, slices, split_words
from cinerank.session import reliable_checkpoint

SHINGLE_WORDS = 5
THRESHOLD = 80
BANDS, BAND_ROWS = 52, 5
BLOCK = 2048
FANOUT = 8
SIGNATURE_WORDS = 64  # of 64 bits


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in order; a shorter text is one shingle, an empty one none."""
    words = split_words(texts)
    run = RunHashes(words.hashes)
    count = np.diff(words.first)
    shingles = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    at = np.concatenate([[0], np.cumsum(shingles)])
    start = np.arange(at[-1]) + np.repeat(words.first[:-1] - at[:-1], shingles)
    hashes = run(start, np.minimum(start + size, np.repeat(words.first[1:], shingles)))
    return [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys for each set, none of which may be empty."""
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])])[:-1]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    seeds = mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32)
    keys = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band, np.uint64)
        for row in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
            lowest = np.minimum.reduceat((values ^ seeds[2 * row]) * (seeds[2 * row + 1] | np.uint32(1)), at)
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + lowest)
        keys[:, band] = key
    return keys.view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, threshold: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= threshold * (len(a) + len(b) - common)


class SignatureTree:
    """Levels of nodes over sets; level 0 holds the sets themselves, in ``order``."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray):
        sizes = np.array([len(s) for s in sets])
        # alike sets side by side: same label, then about the same size, then the same smallest hash
        self.order = np.lexsort((np.array([s[0] for s in sets]), np.log2(sizes).astype(int), labels))
        bits = np.zeros((len(sets), SIGNATURE_WORDS * 64), bool)
        for row, i in enumerate(self.order):
            bits[row, (sets[i] & np.uint64(SIGNATURE_WORDS * 64 - 1)).astype(np.int64)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        size, label = sizes[self.order], labels[self.order]
        hidden = size - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)  # shingles without a bit of their own
        self.levels = [(maps, size, size, hidden, label, label)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, hidden, first, last = self.levels[-1]
            at = np.arange(0, len(maps), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at),
                                np.minimum.reduceat(first, at), np.maximum.reduceat(last, at)))


def _promising(a: tuple, i: np.ndarray, b: tuple, j: np.ndarray, threshold: int) -> np.ndarray:
    """Node pairs that may hold a link between differently labelled sets."""
    (maps_a, low_a, high_a, hidden_a, first_a, last_a), (maps_b, low_b, high_b, hidden_b, first_b, last_b) = a, b
    done = (first_a[i] == last_a[i]) & (first_b[j] == last_b[j]) & (first_a[i] == first_b[j])
    near = (100 * high_a[i] >= threshold * low_b[j]) & (100 * high_b[j] >= threshold * low_a[i])
    keep = np.flatnonzero(near & ~done)
    i, j = i[keep], j[keep]
    common = np.bitwise_count(maps_a[i] & maps_b[j]).sum(axis=1, dtype=np.int64)
    most = common + np.minimum(hidden_a[i], hidden_b[j])
    return keep[(100 + threshold) * most >= threshold * (low_a[i] + low_b[j])]


def tree_links(a: SignatureTree, b: SignatureTree, threshold: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets that may be similar, by walking both trees from their roots."""
    zero = np.zeros(1, np.int64)
    todo = [(len(a.levels) - 1, len(b.levels) - 1, zero, zero)]
    while todo:
        up_a, up_b, i, j = todo.pop()
        if len(i) > 8192:
            todo += [(up_a, up_b, i[:8192], j[:8192]), (up_a, up_b, i[8192:], j[8192:])]
            continue
        keep = _promising(a.levels[up_a], i, b.levels[up_b], j, threshold)
        i, j = i[keep], j[keep]
        if not len(i):
            continue
        if up_a == up_b == 0:
            yield a.order[i], b.order[j]
            continue
        if up_a >= up_b:
            i, j, up_a = *_children(i, j, len(a.levels[up_a - 1][0])), up_a - 1
        else:
            j, i, up_b = *_children(j, i, len(b.levels[up_b - 1][0])), up_b - 1
        todo.append((up_a, up_b, i, j))


def _children(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    below = (i[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    real = below < n
    return below[real], np.repeat(j, FANOUT)[real]


def block_links(ids: np.ndarray, labels: np.ndarray, sets: list[np.ndarray], side: np.ndarray,
                threshold: int) -> list[tuple[int, int]]:
    """Links that join differently labelled sets of the two sides; enough of them to connect all."""
    parent = {int(x): int(x) for x in np.concatenate([labels, ids])}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    parts = [np.flatnonzero(side == s) for s in np.unique(side)]
    trees = [SignatureTree([sets[i] for i in part], labels[part]) for part in parts]
    found = []
    for i, j in tree_links(trees[0], trees[-1], threshold):
        for x, y in zip(parts[0][i], parts[-1][j]):
            a, b = root(int(labels[x])), root(int(labels[y]))
            if a != b and similar(sets[x], sets[y], threshold):
                parent[a] = b
                found.append((int(ids[x]), int(ids[y])))
    return found


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """One row per document: ``id_col``, n_shingles, component_id.

    ``component_id`` is the smallest id reachable by links, the document's own included.  A null,
    empty or blank text has no shingles and links with nothing.  Ids are unique integers.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))

    def sketch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, ids = batch["_text"].tolist(), batch["_id"].to_numpy()
            for low, high in slices(rows):
                sets = shingle_sets(rows[low:high], shingle_words)
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(full)) if full else iter(())
                yield pd.DataFrame({
                    "_id": ids[low:high], "n": [len(s) for s in sets],
                    "key": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "other": [int(mix(~s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "bands": [next(keys) if len(s) else None for s in sets]})

    sketches = reliable_checkpoint(
        texts.mapInPandas(sketch, "_id long, n long, key long, other long, bands array<long>"))
    same = ["n", "key", "other"]
    unique = reliable_checkpoint(sketches.where("n > 0").groupBy(*same)
                                 .agg(F.min(F.struct("_id", "bands")).alias("rep"))
                                 .select(*same, "rep._id", "rep.bands"))
    copies = (sketches.where("n > 0").select("_id", *same)
              .join(unique.select(*same, F.col("_id").alias("rep")), same)
              .where("_id != rep").select(F.col("_id").alias("a"), F.col("rep").alias("b")))
    clusters = _candidate_clusters(unique)
    members = _cluster_sets(texts, clusters, shingle_words)
    links = reliable_checkpoint(copies.unionByName(_links(members, threshold)))
    groups = connected_components(links)
    return (sketches.join(groups, sketches["_id"] == groups["node"], "left")
            .select(F.col("_id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "_id").alias("component_id")))


def _candidate_clusters(unique: DataFrame) -> DataFrame:
    """Rows (node, component) of documents that share a band with another, directly or in steps."""
    buckets = unique.select("_id", F.explode("bands").alias("band"))
    shared = reliable_checkpoint(
        buckets.groupBy("band").agg(F.min("_id").alias("least"), F.count("*").alias("size")).where("size > 1"))
    maybe = flag_members(buckets, "band", key_bitmap(shared, "band"), "_maybe").where("_maybe")
    pairs = maybe.join(shared, "band").where("_id != least").select(F.col("_id").alias("a"), F.col("least").alias("b"))
    return reliable_checkpoint(connected_components(pairs))


def _cluster_sets(texts: DataFrame, clusters: DataFrame, shingle_words: int) -> DataFrame:
    """Shingle sets, as bytes, of the documents in a candidate cluster, and in how many parts to compare it."""
    def to_sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch["_text"].tolist()
            for low, high in slices(rows):
                part = batch.iloc[low:high]
                yield pd.DataFrame({"_id": part["_id"], "component": part["component"], "parts": part["parts"], "set": [
                    s.tobytes() for s in shingle_sets(rows[low:high], shingle_words)]})

    parts = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    keyed = clusters.withColumn("_hash", F.xxhash64("node"))
    wanted = flag_members(texts.withColumn("_hash", F.xxhash64("_id")), "_hash", key_bitmap(keyed, "_hash"), "_maybe")
    return reliable_checkpoint(
        wanted.where("_maybe").join(clusters.join(parts, "component"), F.col("_id") == F.col("node"))
        .select("_id", "_text", "component", "parts")
        .mapInPandas(to_sets, "_id long, component long, parts int, set binary"))


def _links(members: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) inside candidate clusters; enough of them to connect every component."""
    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centre = np.zeros(0, np.uint64)
        for batch in batches:
            rows = []
            for i, component, part, held in zip(batch["_id"], batch["component"], batch["part"], batch["set"]):
                own = np.frombuffer(held, np.uint64)
                if i == component:
                    centre = own.copy()
                    if part:
                        continue
                common = len(np.intersect1d(own, centre, assume_unique=True))
                rows.append((i, component, common, len(own) + len(centre) - common))
            yield pd.DataFrame(rows, columns=["_id", "component", "common", "joint"], dtype="int64")

    # each part of a cluster starts with the centre, so its set is not copied to every other row
    centre = F.col("_id") == F.col("component")
    part = F.when(centre, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("_id"), F.col("parts")).cast("int")))
    compared = reliable_checkpoint(
        members.withColumn("part", F.explode(part)).repartition("component", "part")
        .sortWithinPartitions("component", "part", ~centre)
        .mapInPandas(compare, "_id long, component long, common long, joint long")
        .withColumn("linked", F.col("common") * 100 >= F.col("joint") * threshold)
        .withColumn("distance", 1 - F.col("common") / F.col("joint")))
    direct = compared.where("linked AND _id != component").select(F.col("_id").alias("a"), F.col("component").alias("b"))
    # Jaccard distance obeys the triangle inequality: a document linked to the centre can only link
    # to one that is not if it lies far enough out itself
    reach = 1 - threshold / 100 + 1e-9
    open_ = compared.where("NOT linked").groupBy("component").agg(F.min("distance").alias("nearest"))
    left = (compared.join(open_, "component").where(~F.col("linked") | (F.col("distance") >= F.col("nearest") - reach))
            .select("_id", "component", F.when(F.col("linked"), F.col("component")).otherwise(F.col("_id")).alias("label")))
    left = reliable_checkpoint(left)
    sizes = left.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (left.join(sizes, "component").join(members.select("_id", "set"), "_id")
             .withColumn("own", F.pmod(F.xxhash64("_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "_id", "label", "set"))

    def join_blocks(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["set"]]
        found = block_links(rows["_id"].to_numpy(), rows["label"].to_numpy(), sets, rows["own"].to_numpy(), threshold)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return direct.unionByName(dealt.groupBy("component", "low", "high").applyInPandas(join_blocks, "a long, b long"))


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
