"""Toxic passages as maximum-scoring segments of token log-odds.

Tokens are the first four and five letters of each lower-cased word, so inflected and compound
forms of an insult share a token.  Their weight is the log-odds between labelled toxic and clean
documents under a Dirichlet prior from the whole corpus.  A linear-time scan finds every
maximal-scoring run of words, and an extreme-value model turns a document's best passages into
one probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.keyfilter import without_ids
from cinerank.session import reliable_checkpoint

WORD = re.compile(r"[^\W_]+")
STEMS = (4, 5)
#: Labelled rows that the model is fitted on at most; chosen by hash, so the same rows each time.
SAMPLE_ROWS = 20_000
PRIOR_DOCS = 10.0
#: Prior documents that hold a token at least, so one that is rare in a large corpus can still be telling.
LEAST_PRIOR = 0.5
MIN_Z = 3.0
MIN_ODDS = 2.0  # of the log-odds; weaker tokens mark a topic or a long text, not an insult
#: Share of toxic documents that must hold a token, so edited copies of one text don't set weights.
MIN_SUPPORT = 0.02
BASE_WEIGHT = -0.5
#: What a passage must score to be reported.
MIN_PASSAGE = 4.0


@dataclass
class ToxicityModel:
    """Weights of telling tokens, the decay of chance scores, and the final logistic map."""

    weights: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    logit: tuple[float, float, float] = (0.0, 0.0, 0.0)  # bias, evidence, log words


def stems(word: str) -> set[str]:
    return {word[:n] for n in STEMS}


def maximal_segments(places: list[int], weights: list[float], gap: float = BASE_WEIGHT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a word sequence, in linear time.

    Only the positively weighted words are given; every other word weighs ``gap`` (negative).
    ``end`` is exclusive.  Segments are disjoint and in order.
    """
    # start, end, total before, total at end, place of the nearest earlier one with a smaller total before
    found: list[list[float]] = []
    total, at = 0.0, 0
    for place, weight in zip(places, weights):
        before = total + gap * (place - at)
        total, at = before + weight, place + 1
        item = [place, place + 1, before, total]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= item[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= item[3]:
                break
            item = [found[j][0], item[1], found[j][2], item[3]]
            del found[j:]
        found.append([*item, j])
    return [(int(a), int(b), right - left) for a, b, left, right, _ in found]


def passages(text: str | None, weights: dict[str, float]) -> tuple[int, list[tuple[int, int, float]]]:
    """The number of words, and every scoring segment as (start word, end word, score)."""
    words = WORD.findall((text or "").lower())
    places, found = [], []
    for i, word in enumerate(words):
        w = max(weights.get(word[:4], 0.0), weights.get(word[:5], 0.0))
        if w > 0:
            places.append(i)
            found.append(w)
    return len(words), maximal_segments(places, found)


def evidence(n_words: int, segments: list[tuple[int, int, float]], decay: float) -> float:
    """Minus the log of how many passages this good chance would give a text of this length."""
    if not segments:
        return 0.0
    top = max(s for _, _, s in segments)
    joint = top + math.log(sum(math.exp(decay * (s - top)) for _, _, s in segments)) / decay
    return math.log1p(math.exp(min(decay * joint - math.log(max(n_words, 1)), 50.0)))


def probability(n_words: int, x: float, logit: tuple[float, float, float]) -> float:
    z = logit[0] + logit[1] * x + logit[2] * math.log1p(n_words)
    return 1.0 / (1.0 + math.exp(-max(-50.0, min(50.0, z))))


def _corpus_tokens(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words: Counter[str] = Counter()
        for text in batch["_text"]:
            words.update(WORD.findall((text or "").lower()))
        counts: Counter[str] = Counter()
        for word, n in words.items():
            for stem in stems(word):
                counts[stem] += n
        yield pd.DataFrame({"token": list(counts), "n": list(counts.values())})


def _document_tokens(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({
            "_id": batch["_id"], "label": batch["label"], "copy": batch["copy"],
            "tokens": [sorted({s for w in set(WORD.findall((t or "").lower())) for s in stems(w)})
                       for t in batch["_text"]]})


def _fit_logit(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float, float]:
    """Logistic regression of ``y`` on (1, evidence, log words), lightly ridged, by Newton steps."""
    w = np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(3) * 0.1
        step = np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1]), float(w[2])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents; the prior counts every document.

    Copies of one text count once, so a much-copied document can't make its words look toxic.
    Three quarters of the sample set the weights and the rest the final map.  Without labelled
    rows of both kinds the model knows no toxic token and gives every text the same low score.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    sample = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
              .where("_id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["_id"])
              .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    picked = (texts.join(F.broadcast(sample), "_id")
              .withColumn("copy", F.xxhash64("_text")).withColumn("part", F.pmod("copy", F.lit(4))))
    seen = (picked.where("part > 0")
            .mapInPandas(_document_tokens, "_id long, label int, copy long, tokens array<string>")
            .groupBy("copy").agg(F.max_by("label", "_id").alias("label"), F.max_by("tokens", "_id").alias("tokens")))
    toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
    sizes = seen.agg(toxic.alias("t"), clean.alias("c")).first()
    n_toxic, n_clean = sizes["t"] or 0, sizes["c"] or 0
    if not n_toxic or not n_clean:
        return ToxicityModel(logit=(-3.0, 0.0, 0.0))
    corpus = (texts.mapInPandas(_corpus_tokens, "token string, n long")
              .groupBy("token").agg(F.sum("n").alias("n")))
    total = corpus.agg(F.sum("n")).first()[0] / len(STEMS)
    counts = (seen.select("label", F.explode("tokens").alias("token")).groupBy("token")
              .agg(toxic.alias("t"), clean.alias("c")).where("t > 1"))
    # only tokens that a toxic document of the sample holds can weigh anything
    rows = counts.join(corpus, "token").toPandas()
    t, c = rows["t"].to_numpy(float), rows["c"].to_numpy(float)
    share = rows["n"].to_numpy(float) / total
    # a document holds about a hundred distinct words
    prior = np.maximum(PRIOR_DOCS * np.minimum(share * 100, 0.9), LEAST_PRIOR)
    a, b = t + prior, c + prior
    odds = np.log(a / (n_toxic + PRIOR_DOCS - a)) - np.log(b / (n_clean + PRIOR_DOCS - b))
    telling = (odds / np.sqrt(1 / a + 1 / b) > MIN_Z) & (odds > MIN_ODDS) & (t >= MIN_SUPPORT * n_toxic)
    weights = dict(zip(rows["token"][telling], odds[telling].round(4)))
    weights = {k: float(v) for k, v in weights.items() if v > 0}
    decay = _chance_decay(odds[telling], share[telling])
    rest = picked.where("part = 0").select("_id", "_text", "label")
    scored = _scored(rest, ToxicityModel(weights, decay), ["label int"]).select("label", "n_words", "evidence").toPandas()
    if scored["label"].nunique() < 2:
        return ToxicityModel(weights, decay, (-3.0, 1.0, 0.0))
    x = np.column_stack([np.ones(len(scored)), scored["evidence"], np.log1p(scored["n_words"])])
    return ToxicityModel(weights, decay, _fit_logit(x, scored["label"].to_numpy(float)))


def _chance_decay(odds: np.ndarray, share: np.ndarray) -> float:
    """The positive root of E[exp(decay * weight)] = 1 over the corpus's tokens."""
    low, high = 1e-3, 20.0
    rest = max(1.0 - share.sum(), 1e-6)
    for _ in range(60):
        mid = (low + high) / 2
        mean = rest * math.exp(mid * BASE_WEIGHT) + float(np.sum(share * np.exp(np.minimum(mid * odds, 600))))
        low, high = (mid, high) if mean < 1 else (low, mid)
    return low


def _scored(texts: DataFrame, model: ToxicityModel, extra: list[str] = ()) -> DataFrame:
    carried = [x.split()[0] for x in extra]

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["_text"]:
                n, found = passages(text, model.weights)
                x = evidence(n, found, model.decay)
                rows.append((n, x, probability(n, x, model.logit),
                             [{"start_word": a, "end_word": b, "score": s} for a, b, s in found if s >= MIN_PASSAGE]))
            out = pd.DataFrame(rows, columns=["n_words", "evidence", "score", "passages"])
            for name in ["_id", *carried]:
                out[name] = batch[name].to_numpy()
            yield out

    schema = ("n_words long, evidence double, score double, "
              "passages array<struct<start_word: int, end_word: int, score: double>>, _id long")
    return texts.mapInPandas(score, ", ".join([schema, *extra]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per document: ``id_col``, score (0 to 1), predicted (score of 0.5 or more), n_words, passages.

    ``passages`` are the toxic runs of words, in order, as word positions.  A null or empty text
    has no words and no passages, and still gets a score.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return _scored(texts, model).select(
        F.col("_id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_words", "passages")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, all columns as they are.

    Only ids and texts are scored; rows are then dropped by id, so one without an id stays.
    """
    toxic = score_toxicity(docs, model, id_col, text_col).where("predicted = 1").select(id_col)
    return without_ids(docs, id_col, reliable_checkpoint(toxic.distinct()))


def held_out(id_col: str, folds: int, fold: int):
    """Whether crc32 of the id's decimal text leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids never train the model."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out("doc_id", 5, 0))
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    return scores.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted", "passages")
