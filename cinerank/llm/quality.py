"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  Its features describe its own characters and those of the
lines before and after it.  Forward-backward marginals, weighted by line length, give the share of
a document that reads well, and a logistic map turns that share into the probability that people
label the document as good.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.toxicity import held_out
from cinerank.llm.words import slices, split_words

#: Labelled rows that the model is fitted on at most; chosen by hash, so the same rows each time.
SAMPLE_ROWS = 6_000
STEPS = 120
_CLASSES = {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": (9, 32),
            "stop": b".,;:?'\"", "mark": b"!#$%&*+<=>@\\^_`|~/(){}[]-", "other": range(128, 256)}
_CLASS_OF = np.zeros(256, np.int64)
for _i, _chars in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_chars)] = _i


@dataclass
class QualityModel:
    """Emission weights (feature, label), transitions (label, label), and the final logistic map."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    logit: tuple[float, float]


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths in bytes, and each text's first line.

    Every text has at least one line, so an empty text is one empty line.
    """
    words = split_words(texts)
    buffer = words.buffer.copy()
    buffer[words.begin[1:] - 1] = 10  # a text's last line ends with it
    ends = np.flatnonzero(buffer == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
    length = ends - starts
    kinds = _CLASS_OF[buffer]
    share = np.empty((len(ends), len(_CLASSES)))
    for kind in range(len(_CLASSES)):
        total = np.concatenate([[0], np.cumsum(kinds == kind)])
        share[:, kind] = (total[ends] - total[starts]) / np.maximum(length, 1)
    at = np.searchsorted(words.start, np.append(starts, len(buffer)))
    n = np.diff(at)
    same = np.concatenate([[0], np.cumsum(words.hashes[1:] == words.hashes[:-1]), [0]])[:len(words.hashes)]
    total = np.concatenate([[0], same])
    again = (total[at[1:]] - total[at[:-1]]) / np.maximum(n, 1)
    line = np.add.reduceat(np.append(words.hashes, np.uint64(0)), at[:-1]) * (n > 0)
    repeat = np.concatenate([[False], line[1:] == line[:-1]]) & (n > 0)
    own = np.column_stack([share, np.log1p(length), np.log1p(n), length / np.maximum(n, 1), again, repeat])
    first = np.searchsorted(starts, words.begin)
    edge_low, edge_high = np.zeros(len(ends), bool), np.zeros(len(ends), bool)
    edge_low[first[:-1]] = edge_high[first[1:] - 1] = True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[edge_low], after[edge_high] = own[edge_low], own[edge_high]  # an edge line is its own neighbour
    return np.column_stack([own, before, after]), length, first


def _padded(scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chains side by side, (step, chain, label), and which places hold a line."""
    size = np.diff(first)
    chain = np.repeat(np.arange(len(size)), size)
    step = np.arange(first[-1]) - np.repeat(first[:-1], size)
    out = np.zeros((size.max(initial=0), len(size), 2))
    out[step, chain] = scores
    real = np.zeros(out.shape[:2], bool)
    real[step, chain] = True
    return out, real


def forward_backward(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of every line's labels, and the expected number of each move between labels."""
    emit, real = _padded(scores, first)
    emit = np.exp(emit - emit.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, behind = np.ones_like(emit), np.ones_like(emit)
    ahead[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
    for t in range(1, len(emit)):
        x = (ahead[t - 1] @ step) * emit[t]
        ahead[t] = np.where(real[t, :, None], x / np.maximum(x.sum(axis=1, keepdims=True), 1e-300), ahead[t - 1])
    count = np.zeros((2, 2))
    for t in range(len(emit) - 1, 0, -1):
        later = emit[t] * behind[t]
        pair = ahead[t - 1][:, :, None] * step * later[:, None, :]
        pair /= np.maximum(pair.sum(axis=(1, 2), keepdims=True), 1e-300)
        count += pair[real[t]].sum(axis=0)
        x = later @ step.T
        behind[t - 1] = np.where(real[t, :, None], x / np.maximum(x.sum(axis=1, keepdims=True), 1e-300), 1.0)
    both = ahead * behind
    both /= both.sum(axis=2, keepdims=True)
    size = np.diff(first)
    return both[np.arange(first[-1]) - np.repeat(first[:-1], size), np.repeat(np.arange(len(size)), size)], count


def good_share(marginals: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each document's expected share of good text; a line's end counts as one byte."""
    weight = length + 1.0
    return np.add.reduceat(marginals[:, 1] * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])


def _train(x: np.ndarray, length: np.ndarray, first: np.ndarray, labels: np.ndarray) -> QualityModel:
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    size = np.diff(first)
    truth = np.eye(2)[np.repeat(labels, size)]
    kept = np.zeros((2, 2))
    np.add.at(kept, (labels, labels), size - 1)
    weights, moves = np.zeros((x.shape[1], 2)), np.zeros((2, 2))
    # rare labels and long documents get no more say than others
    balance = np.repeat(1 / size / np.bincount(labels, minlength=2)[labels], size)[:, None]
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(STEPS):
        marginals, count = forward_backward(x @ weights, moves, first)
        slopes = x.T @ ((truth - marginals) * balance) - 1e-4 * weights, (kept - count) / len(x) - 1e-2 * moves
        for value, slope, past in zip((weights, moves), slopes, speed):
            past *= 0.9
            past += slope
            value += 0.3 * past
    marginals, _ = forward_backward(x @ weights, moves, first)
    share = good_share(marginals, length, first)
    a = b = 0.0
    for _ in range(50):  # logistic regression on the share, by Newton steps
        p = 1 / (1 + np.exp(-(a + b * share)))
        z = np.column_stack([np.ones(len(share)), share])
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(2), z.T @ (labels - p) - 0.1 * np.array([a, b]))
        a, b = a + step[0], b + step[1]
    return QualityModel(mean, scale, weights, moves, (float(a), float(b)))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on at most ``sample_rows`` labelled documents; None when they don't hold both labels.

    Tasks turn texts into line features; the driver gets those of the sample alone.
    """
    sample = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
              .where("_id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["_id"])
              .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))

    def features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["_text"].tolist()
            for low, high in slices(texts):
                x, length, first = line_features(texts[low:high])
                cut = list(zip(first[:-1], first[1:]))
                yield pd.DataFrame({"_id": batch["_id"].to_numpy()[low:high], "label": batch["label"].to_numpy()[low:high],
                                    "x": [x[a:b].astype("<f4").tobytes() for a, b in cut],
                                    "length": [length[a:b].astype("<i8").tobytes() for a, b in cut]})

    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(sample), "_id")
            .mapInPandas(features, "_id long, label int, x binary, length binary").toPandas().sort_values("_id"))
    if rows["label"].nunique() < 2:
        return None
    length = [np.frombuffer(b, "<i8") for b in rows["length"]]
    x = np.frombuffer(b"".join(rows["x"]), "<f4").reshape(sum(map(len, length)), -1).astype(float)
    first = np.concatenate([[0], np.cumsum([len(n) for n in length])])
    return _train(x, np.concatenate(length), first, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document: ``id_col``, score (0 to 1), predicted, good_share, n_lines.

    A null or empty text counts as one empty line.  Without a model every score is 0.5.
    """
    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["_text"].tolist()
            for low, high in slices(texts):
                x, length, first = line_features(texts[low:high])
                if model is None:
                    share, p = np.full(high - low, 0.5), np.full(high - low, 0.5)
                else:
                    x = np.column_stack([(x - model.mean) / model.scale, np.ones(len(x))])
                    share = good_share(forward_backward(x @ model.weights, model.moves, first)[0], length, first)
                    p = 1 / (1 + np.exp(-(model.logit[0] + model.logit[1] * share)))
                yield pd.DataFrame({"_id": batch["_id"].to_numpy()[low:high], "score": p, "good_share": share,
                                    "n_lines": np.diff(first)})

    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInPandas(score, "_id long, score double, good_share double, n_lines long")
            .select(F.col("_id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                    "good_share", "n_lines"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a third of the ids never train the model."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out("doc_id", 3, 1))
    scores = score_quality(docs, fit_quality(docs, labels))
    return scores.withColumn("held_out", held_out("doc_id", 3, 1)).select(
        "doc_id", "held_out", "score", "predicted", "good_share", "n_lines")
