"""A fixed-size bitmap of 64-bit keys, built by Spark and tested before a shuffle.

The bitmap has ``bits`` bits whatever the number of keys, so it is safe to broadcast.  A set
bit means "maybe a member": callers follow up with an exact join, and the filter only keeps
rows that cannot match out of that join's shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
_BUCKET_BITS = 32768  # of one value of bitmap_construct_agg


def _slot(key: Column, bits: int) -> Column:
    return F.pmod(key, F.lit(bits)) + 1


def key_bitmap(keys: DataFrame, key: str, bits: int = BITS) -> DataFrame:
    """Rows (bucket, bitmap) with the bit of every non-null ``key`` set; ``bits`` is a power of two."""
    slot = _slot(F.col(key), bits)
    return (keys.where(F.col(key).isNotNull())
            .groupBy(F.bitmap_bucket_number(slot).alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bitmap")))


def flag_members(df: DataFrame, key: str, bitmap: DataFrame, flag: str, bits: int = BITS) -> DataFrame:
    """``df`` with a boolean ``flag``: false only where ``key`` is certainly not in the bitmap."""
    slot = _slot(F.col(key), bits)
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(F.col("_bitmap"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))),
                  16, 10).cast("int")
    bit = F.floor(byte / F.pow(F.lit(2), F.pmod(place, F.lit(8)))).cast("int") % 2
    return (df.withColumn("_bucket", F.bitmap_bucket_number(slot))
            .join(F.broadcast(bitmap), "_bucket", "left")
            .withColumn(flag, F.coalesce(bit == 1, F.lit(False)))
            .drop("_bucket", "_bitmap"))


def split_by_ids(df: DataFrame, id_col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose id may be in the first column of ``ids``, and the rest.

    Only the first part needs a join with ``ids``; the wide rows of the rest are not shuffled.
    """
    bitmap = key_bitmap(ids.select(F.xxhash64(ids.columns[0]).alias("_hash")), "_hash")
    flagged = flag_members(df.withColumn("_hash", F.xxhash64(id_col)), "_hash", bitmap, "_maybe")
    parts = flagged.where("_maybe"), flagged.where("NOT _maybe")
    return parts[0].drop("_hash", "_maybe"), parts[1].drop("_hash", "_maybe")


def without_ids(df: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose id is not in the first column of ``ids``."""
    maybe, rest = split_by_ids(df, id_col, ids)
    gone = ids.select(F.col(ids.columns[0]).alias("_gone"))
    return rest.unionByName(maybe.join(gone, F.col(id_col) == F.col("_gone"), "left_anti"))


def bitmap_bytes(bitmap: DataFrame, bits: int = BITS) -> np.ndarray:
    """The whole bitmap as ``bits / 8`` bytes, for tasks that test keys with NumPy."""
    out = np.zeros(max(bits, _BUCKET_BITS) // 8, np.uint8)
    for bucket, part in bitmap.toLocalIterator():
        at = (bucket - 1) * (_BUCKET_BITS // 8)
        out[at:at + len(part)] = np.frombuffer(bytes(part), np.uint8)
    return out


def members(keys: np.ndarray, bitmap: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Which of the 64-bit ``keys`` may be in the bitmap."""
    slot = keys.view(np.uint64) & np.uint64(bits - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
