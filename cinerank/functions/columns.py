"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split of the rating corpus by the remainder of its timestamp: r < TRAIN_BELOW is train,
# r < VALIDATION_BELOW is validation, the rest is test.  Remainders keep the sign of ts, so a
# negative stamp always lands in train.
SPLIT_MODULUS = 10
TRAIN_BELOW = 6
VALIDATION_BELOW = 8
SPLITS = ("train", "validation", "test")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_usable_rating(rating="rating", ts="ts") -> Column:
    """A corpus row can be trained or evaluated on: rating and ts present, rating a number.

    Out-of-range values and repeats stay usable.
    """
    r = _c(rating)
    return r.isNotNull() & _c(ts).isNotNull() & ~F.isnan(r)


def is_positive_rating(rating="rating") -> Column:
    """A personal rating counts as a real rating: strictly positive and numeric.

    ``NaN > 0`` is true in Spark, so NaN is ruled out explicitly.
    """
    r = _c(rating)
    return F.coalesce(r.isNotNull() & ~F.isnan(r) & (r > 0), F.lit(False))


def split_of(ts="ts", modulus: int = SPLIT_MODULUS, train_below: int = TRAIN_BELOW,
             validation_below: int = VALIDATION_BELOW) -> Column:
    """Deterministic, non-chronological split label from the timestamp remainder."""
    r = _c(ts) % modulus
    return (F.when(r < train_below, F.lit("train"))
            .when(r < validation_below, F.lit("validation"))
            .otherwise(F.lit("test")))


def release_label(col="release_date") -> Column:
    """Release date as ``yyyy-MM-dd`` text; null stays null."""
    return F.date_format(_c(col), "yyyy-MM-dd")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def rating_stamp(ts, legacy: bool = False) -> Column:
    """Stamp stored with a submission's ratings.

    Full epoch seconds (floor) by default.  ``legacy=True`` reproduces the older nine-digit
    stamp: the decimal text of epoch milliseconds with its first digit dropped, then the next
    nine characters read as an integer.
    """
    if legacy:
        return F.substring(F.unix_millis(_c(ts)).cast("string"), 2, 9).cast("bigint")
    return F.unix_seconds(_c(ts))


def draw_number(seed: int, *parts) -> Column:
    """Reproducible 60-bit draw: the first 15 hex digits of md5('seed:part1:part2...')."""
    text = F.concat_ws(":", F.lit(str(seed)), *[_c(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def number_text(col) -> Column:
    """Shortest decimal text that reads back to the same floating value ('4.0', '3.5', 'NaN')."""
    return _c(col).cast("string")


def dot(a, b) -> Column:
    """Dot product of two equal-length numeric arrays."""
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x * y), F.lit(0.0).cast("double"),
                       lambda acc, v: acc + v)


def trimmed(text: Column) -> Column:
    """The text without ASCII white space (tabs and line ends included) at either end."""
    return F.trim(text, F.lit(" \t\n\x0b\f\r"))
