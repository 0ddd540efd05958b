"""Remove byte strings that already stand in an earlier document, found with suffix arrays.

Every string of ``length`` bytes holds one k-gram of smallest hash, its anchor, which only depends
on the string.  Consecutive strings with the same anchor form a unit.  Anchors found in a single
document can't belong to a repeated string; a first scan counts anchors and a second sends on only
the units whose anchor repeats, dealt out by anchor.  So all copies of a string meet in one task,
together with little else, and each task suffix-sorts its own units.

There, common prefixes come from the Burrows-Wheeler transform: boundaries between neighbouring
suffixes are found by increasing length of the prefix they share, by extending known intervals
backwards by one byte, and the search stops at ``length``.  What has no boundary by then is an
interval of suffixes that share at least ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.keyfilter import bitmap_bytes, key_bitmap, members, split_by_ids
from cinerank.llm.words import RunHashes, slices
from cinerank.session import reliable_checkpoint

LENGTH = 50
ANCHOR = 20
_BITS = 1 << 28  # of the bitmap of repeated anchors
_CHUNK = 1 << 20  # bytes that are suffix-sorted at once, if no single anchor needs more
_HELD = 1 << 21  # anchors that a task merges before it sends them on


def sort_suffixes(text: np.ndarray, stop: np.ndarray, length: int) -> np.ndarray:
    """Order all suffixes of texts that each end at a ``stop`` by their first ``length`` bytes.

    A stop sorts before any byte, and stops among themselves by place.  The order beyond
    ``length`` bytes is open: it can't part suffixes that share less than that.
    """
    n = len(text)
    at = np.arange(n)
    room = np.flatnonzero(stop)[np.cumsum(stop) - stop] - at  # bytes before the suffix's stop
    key = np.zeros(n, np.int64)
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(6, np.int64)])
    for i in range(6):
        key = key << 9 | np.where(room > i, padded[i:i + n], 0)
    order, width = np.argsort(key, kind="stable"), 6
    rank = np.empty(n, np.int64)
    # suffixes that end within the compared width are told apart by place already
    ended = room[order] < width
    fresh = np.concatenate([[True], (key[order][1:] != key[order][:-1]) | ended[1:] | ended[:-1]])
    rank[order] = np.maximum.accumulate(np.where(fresh, at, 0))
    while width < length:
        # a rank is the first row of its tie, so ties are sorted in their own rows
        tied = np.flatnonzero(~fresh | ~np.append(fresh[1:], True))
        if not len(tied):
            break
        rows = order[tied]
        key = rank[rows] * n + np.where(room[rows] >= width, rank[np.minimum(rows + width, n - 1)], 0)
        by_key = np.argsort(key, kind="stable")
        order[tied], key, width = rows[by_key], key[by_key], width * 2
        ended = room[order[tied]] < width
        fresh[tied] = np.concatenate([[True], (key[1:] != key[:-1]) | ended[1:] | ended[:-1]])
        rank[order[tied]] = np.maximum.accumulate(np.where(fresh[tied], tied, 0))
    return order


def shared_intervals(text: np.ndarray, stop: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and where a new interval of suffixes with ``length`` common bytes begins."""
    order = sort_suffixes(text, stop, length)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    # the row that a row comes from when its first byte is put in front: the transform's inverse step
    shorter = rank[(order + 1) % len(order)]
    first, ends = text[order], stop[order]
    boundary = np.concatenate([[True], (first[1:] != first[:-1]) | ends[1:] | ends[:-1]])
    open_ = np.flatnonzero(~boundary)
    for _ in range(1, length):
        seen = np.cumsum(boundary)
        found = seen[shorter[open_]] > seen[shorter[open_ - 1]]
        if not found.any():
            break
        boundary[open_[found]] = True
        open_ = open_[~found]
    return order, boundary


def first_owners(spans: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For every start in every span, the smallest owner of a span that holds the same string."""
    text = np.frombuffer(b"\0".join([*spans, b""]), np.uint8)
    size = np.array([len(s) + 1 for s in spans])
    begin = np.concatenate([[0], np.cumsum(size)])
    stop = np.zeros(len(text), bool)
    stop[begin[1:] - 1] = True
    order, boundary = shared_intervals(text, stop, length)
    least = np.minimum.reduceat(np.repeat(owners, size)[order], np.flatnonzero(boundary))
    out = np.empty(len(text), owners.dtype)
    out[order] = least[np.cumsum(boundary) - 1]
    return [out[a:b - length] for a, b in zip(begin[:-1], begin[1:])]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    have = 1
    while have * 2 <= width:
        values, have = np.minimum(values[:-have], values[have:]), have * 2
    rest = width - have
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def units(texts: list[str | None], length: int) -> tuple[np.ndarray, ...]:
    """Buffer, and per unit: text index, anchor, first start in the text, starts, hash of its bytes."""
    data = [(t or "").encode() for t in texts]
    buffer = np.frombuffer(b"".join(data), np.uint8)
    size = np.array([len(d) for d in data])
    begin = np.concatenate([[0], np.cumsum(size)])
    none = np.zeros(0, np.int64)
    if len(buffer) < length:
        return buffer, begin, none, none, none, none, none
    run = RunHashes(buffer)
    at = np.arange(len(buffer) - ANCHOR + 1)
    anchor = _sliding_min(run(at, at + ANCHOR), length - ANCHOR + 1)
    text = np.repeat(np.arange(len(data)), size)[:len(anchor)]
    start = np.arange(len(anchor))
    whole = start + length <= begin[text + 1]
    fresh = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]) & whole
    first = np.flatnonzero(fresh)
    if not len(first):
        return buffer, begin, none, none, none, none, none
    count = np.add.reduceat(whole, first, dtype=np.int64)
    text = text[first]
    return (buffer, begin, text, anchor[first].view(np.int64), first - begin[text], count,
            run(first, first + count + length - 1).view(np.int64))


def _deal(anchors: list[np.ndarray], buckets: int) -> pd.DataFrame:
    """Rows (bucket, keys): 32 bits of every anchor, put once, or twice if it came more often."""
    found, n = np.unique(np.concatenate(anchors), return_counts=True)
    keys = np.repeat(found, np.minimum(n, 2)).view(np.uint64)
    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, raw = bucket[order], keys[order].astype("<u4").tobytes()
    edge = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    return pd.DataFrame({"bucket": bucket[edge[:-1]],
                         "keys": [raw[4 * a:4 * b] for a, b in zip(edge[:-1], edge[1:])]})


def _repeats(keys: list[bytes]) -> pd.DataFrame:
    found, n = np.unique(np.frombuffer(b"".join(keys), "<u4"), return_counts=True)
    return pd.DataFrame({"anchor": found[n > 1].astype(np.int64)})


def repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Rows (anchor): the low 32 bits of every anchor that stands in several texts.

    Anchors travel as packed numbers, many to a row.  One that is alone may be reported when it
    agrees with another in bucket and low bits, which only costs its units a shuffle.
    """
    buckets = max(4096, 16 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            rows = batch["_text"].tolist()
            for low, high in slices(rows):
                _, _, text, anchor, *_ = units(rows[low:high], length)
                order = np.lexsort((text, anchor))
                text, anchor = text[order], anchor[order]
                other = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])[:len(anchor)]
                held.append(anchor[other])
                size += len(held[-1])
                if size >= _HELD:
                    yield _deal(held, buckets)
                    held, size = [], 0
        if size:
            yield _deal(held, buckets)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, current = [], None
        for batch in batches:
            for bucket, keys in zip(batch["bucket"], batch["keys"]):
                if bucket != current and held:
                    yield _repeats(held)
                    held = []
                current = bucket
                held.append(keys)
        if held:
            yield _repeats(held)

    return (texts.select("_text").mapInPandas(pack, "bucket long, keys binary")
            .repartition("bucket").sortWithinPartitions("bucket").mapInPandas(count, "anchor long"))


def _ranges(doc: int, start: int, covered: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    n = int(np.count_nonzero(covered))
    if n in (0, len(covered)):
        return [(doc, start, start + n - 1 + length)] if n else []
    edge = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    return [(doc, start + int(a), start + int(b) - 1 + length) for a, b in zip(edge[::2], edge[1::2])]


def _resolve(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Byte ranges of these units that an earlier document holds; anchors are complete."""
    out = []
    which, spans = pd.factorize(rows["span"])
    docs, starts = rows["_id"].to_numpy(), rows["start"].to_numpy()
    order = np.lexsort((docs, which))
    head = np.flatnonzero(np.diff(which[order], prepend=-1))
    owners = docs[order][head]
    keys = rows["anchor"].to_numpy()[order][head]
    _, key, times = np.unique(keys, return_inverse=True, return_counts=True)
    mixed = times[key] > 1  # an anchor with one kind of unit is one interval as it stands
    firsts: dict[int, np.ndarray] = {}
    if mixed.any():
        places = np.flatnonzero(mixed)
        firsts = dict(zip(places.tolist(), first_owners([spans[i] for i in places], owners[places], length)))
    for doc, start, span in zip(docs.tolist(), starts.tolist(), which.tolist()):
        if span in firsts:
            out += _ranges(doc, start, firsts[span] < doc, length)
        elif owners[span] < doc:
            out.append((doc, start, start + len(spans[span])))
    return pd.DataFrame(out, columns=["_id", "start", "end"], dtype="int64")


def repeated_ranges(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (_id, start, end): byte ranges covered by strings that start in an earlier document."""
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))

    bitmap = texts.sparkSession.sparkContext.broadcast(
        bitmap_bytes(key_bitmap(repeated_anchors(texts, length), "anchor", _BITS), _BITS))

    def candidates(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, ids = batch["_text"].tolist(), batch["_id"].to_numpy()
            for low, high in slices(rows):
                buffer, begin, text, anchor, start, count, content = units(rows[low:high], length)
                maybe = members(anchor, bitmap.value, _BITS)
                text, anchor, start, count, content = (x[maybe] for x in (text, anchor, start, count, content))
                doc = ids[low:high][text]
                # of equal units here, only those of the first document need to travel
                order = np.lexsort((doc, content))
                head = np.flatnonzero(np.concatenate([[True], np.diff(content[order]) != 0])[:len(order)])
                least = np.empty(len(order), doc.dtype)
                least[order] = np.repeat(doc[order][head], np.diff(np.append(head, len(order))))
                raw = buffer.tobytes()
                spans = [raw[a:a + n] if first else None for a, n, first in zip(
                    (begin[text] + start).tolist(), (count + length - 1).tolist(), (doc == least).tolist())]
                yield pd.DataFrame({"anchor": anchor, "_id": doc, "start": start,
                                    "end": start + count + length - 1, "span": spans})

    def resolve(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            settled = batch["span"].isna()
            yield batch.loc[settled, ["_id", "start", "end"]]
            batch = batch[~settled]
            waiting.append(batch)
            size += int((batch["end"] - batch["start"]).sum())
            if size >= _CHUNK:
                rows = pd.concat(waiting)
                last = rows["anchor"].to_numpy() == rows["anchor"].iloc[-1]  # its other units may follow
                yield _resolve(rows[~last], length)
                waiting = [rows[last]]
                size = int((waiting[0]["end"] - waiting[0]["start"]).sum())
        if waiting:
            yield _resolve(pd.concat(waiting), length)

    return (texts.mapInPandas(candidates, "anchor long, _id long, start long, end long, span binary")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(resolve, "_id long, start long, end long"))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, kept (the bytes that stay), n_bytes, removed.

    Removed is every UTF-8 byte that a ``length``-byte string covers which also starts in a
    document with a smaller id; strings are judged on the input.  ``removed`` lists the maximal
    byte ranges (start, end).  ``kept`` is binary, since a cut may fall inside a character.  Null
    texts count as empty, and strings never cross documents.  Ids are unique integers.
    """
    covered = reliable_checkpoint(
        repeated_ranges(docs, length, id_col, text_col).groupBy(F.col("_id").alias("_covered"))
        .agg(F.collect_list(F.struct("start", "end")).alias("_cover")))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    maybe, rest = split_by_ids(texts, "_id", covered)
    joined = (maybe.join(covered, F.col("_id") == F.col("_covered"), "left").drop("_covered")
              .unionByName(rest, allowMissingColumns=True))

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.iloc[low:low + 1000]
                rows = [(doc, *cut_bytes((text or "").encode(), cover))
                        for doc, text, cover in zip(part["_id"], part["_text"], part["_cover"])]
                yield pd.DataFrame(rows, columns=["_id", "kept", "n_bytes", "removed"])

    return (joined.mapInPandas(cut, "_id long, kept binary, n_bytes long, removed array<struct<start: long, end: long>>")
            .withColumnRenamed("_id", id_col))


def cut_bytes(data: bytes, cover: list[dict] | None) -> tuple[bytes, int, list[dict]]:
    """What stays of ``data``, its length, and the maximal ranges that go."""
    removed: list[dict] = []
    for start, end in sorted((c["start"], c["end"]) for c in (cover if cover is not None else ())):
        if removed and start <= removed[-1]["end"]:
            removed[-1]["end"] = max(end, removed[-1]["end"])
        else:
            removed.append({"start": start, "end": end})
    edges = [0, *(x for r in removed for x in (r["start"], r["end"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), len(data), removed


def document_strings(spark: SparkSession, base: str) -> DataFrame:
    """Per document: bytes in all and removed, removed runs, and a digest of the rest."""
    cut = remove_repeated_strings(spark.read.parquet(f"{base}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
