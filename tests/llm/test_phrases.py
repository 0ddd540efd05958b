"""Collocations against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cinerank.llm import phrases


def _rows():
    rng = random.Random(6)
    common = ["the", "of", "New", "york", "city", "hall", "naïve", "a"]
    fixed = ["new York city hall", "united  states", "of the", "the the the the", "salt and\tpepper pots here"]
    rows = []
    for i in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice(common) for _ in range(rng.randrange(0, 60))]
        text = "".join(p + rng.choice([" ", " ", " ", " ", ", ", ". ", "\n", "\x0b", "\r\n", "  \t", " "]) for p in parts)
        rows.append((text, rng.choice(["en", "en", "en", "de", None])))
    return rows + [(None, "en"), ("", None), (" .,; ", "fr"), ("one", "fr")]


def _expected(rows, least, listed):
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count[lang].update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, f in count.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in known.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], a)
        scored = []
        for p, a in known.items():
            if inside[p] < a:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:listed])]
    return sorted(out)


@pytest.mark.parametrize("bits", [64, 9])  # with nine bits most fingerprints are shared
def test_collocations_match_plain_counts(spark, monkeypatch, bits):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "text string, lang string, n int, phrase string").repartition(3)
    monkeypatch.setattr(phrases, "_SLICE", 3000)
    want = _expected(rows, 12, 40)
    assert len(want) > 60
    assert sorted(map(tuple, phrases.collocations(docs, least=12, listed=40, bits=bits).collect())) == want


def test_long_texts_are_worked_on_in_parts(monkeypatch):
    text = " ".join(t for t, _ in _rows() if t)
    whole = phrases._split([text, text])
    monkeypatch.setattr(phrases, "_BYTES", 100)
    parts = phrases._split([text, text])
    assert all((getattr(whole, c) == getattr(parts, c)).all() for c in ("text", "start", "end"))
    assert all((a == b).all() for a, b in zip(whole.hashes, parts.hashes))
    assert ((whole.piece[1:] == whole.piece[:-1]) == (parts.piece[1:] == parts.piece[:-1])).all()


def test_scores_are_exact_where_products_pass_64_bits(spark):
    a, n, left, right = 9_000_000_000_123, 70_000_000_000_007, 9_500_000_000_001, 9_700_000_000_003
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert row.select(phrases.score().alias("s")).first()["s"] == 1000 * a * n // (left * right)


def test_no_rows_and_no_frequent_phrase(spark):
    docs = spark.createDataFrame([("a b", "en")], "text string, lang string")
    assert phrases.collocations(docs).count() == 0 and phrases.collocations(docs.limit(0)).count() == 0


def test_a_task_sends_each_frequent_run_once(spark, monkeypatch):
    docs = spark.createDataFrame([("red green blue", "en")] * 8, "text string, lang string")
    texts = phrases._hashed(docs, "text", "lang")
    frequent = phrases._frequent_runs(texts, 2, 8, 64, None)
    sent, spread = [], type(texts).mapInPandas

    def spy(frame, func, schema):
        batch = frame.toPandas()
        sent.extend(len(part) for part in func(iter([batch[:4], batch[4:]])))
        return spread(frame, func, schema)

    monkeypatch.setattr(type(texts), "mapInPandas", spy)
    found = phrases._pointers(texts, frequent, 8, 64).collect()
    assert sent == [2]
    assert sorted((r["size"], r["n"]) for r in found) == [(2, 8), (2, 8)]
