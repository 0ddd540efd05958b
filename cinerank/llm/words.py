"""Words of many texts at once, as NumPy arrays of places and 64-bit hashes.

A word is a run of bytes other than ASCII white space, hashed with A-Z in lower case.  Hashes of
runs of words come from running sums, so any run costs the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

BATCH_BYTES = 8 << 20
HASHED_BYTES = 1 << 20
_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, and of its inverse, modulo 2**64; kept unless there are many."""
    global _powers
    if _powers.shape[1] >= n:
        return _powers[:, :n]
    fresh = np.empty((2, max(n, 1 << 16)), np.uint64)
    fresh[:, 0] = 1
    fresh[0, 1:], fresh[1, 1:] = _BASE, _BASE_INVERSE
    np.multiply.accumulate(fresh, axis=1, out=fresh)
    if n <= 2 * HASHED_BYTES:
        _powers = fresh
    return fresh[:, :n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RunHashes:
    """Hashes of any run of a sequence of 64-bit values (or bytes)."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.inverse = powers(n + 1)[1]
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(n + 1)[0][:n], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of consecutive texts: ``first[d]`` to ``first[d + 1]`` are those of text ``d``."""

    buffer: np.ndarray  # the texts' bytes, each text followed by a space
    begin: np.ndarray  # of each text in the buffer
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def split_words(texts: list[str | None]) -> Words:
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    buffer = np.frombuffer(b" ".join([*data, b""]), np.uint8) if data else np.zeros(0, np.uint8)
    begin = np.concatenate([[0], np.cumsum([len(d) + 1 for d in data], dtype=np.int64)]).astype(np.int64)
    space = _SPACE[buffer]
    before = np.concatenate([[True], space[:-1]]) if len(space) else space
    start = np.flatnonzero(~space & before)
    end = np.flatnonzero(space & ~before)
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):  # a stretch at a time: running sums take many times the memory of the text
        after = max(at + 1, int(np.searchsorted(end, start[at] + HASHED_BYTES, side="right")))
        low = start[at]
        run = RunHashes(_LOWER[buffer[low:end[after - 1]]])
        hashes[at:after] = run(start[at:after] - low, end[at:after] - low)
        at = after
    return Words(buffer, begin, start, end, hashes, np.searchsorted(start, begin))


def slices(texts: list[str | None], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of texts of about ``size`` characters, to bound the arrays above."""
    low = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= size:
            yield low, i + 1
            low, total = i + 1, 0
    if low < len(texts):
        yield low, len(texts)


def bound_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python in batches of ``BATCH_BYTES``, unless the session sets a bound.

    Without one a batch is 10,000 rows, however long their texts are.
    """
    if spark.conf.get(_BATCH_KEY, None) is None:
        spark.conf.set(_BATCH_KEY, BATCH_BYTES)
