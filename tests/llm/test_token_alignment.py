"""Token alignment against whole-text encoding and plain loops, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cinerank.llm import token_alignment as T

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, T.RANKS), os.path.join(FOLDER, T.PIECES)


def _texts():
    rng = random.Random(4)
    odd = [None, "", " ", "  ", "a ", " a", "a  b", "a   b \n c\n \nd", "x\x1c y\x85 z　 w", "▁ held", "tab\t\t x  ",
           "naïve 😀😀 ﬁ ½ 中文 字", "<s> </s> <|endoftext|> <0x0A>", "don't we'll I'M", "12345 3.14 1,000", "\n", "\r\n a",
           "é" * 50, "à b​ c", "same text", "same text"]
    signs = ["the", "of", "word", "inter", "national", " ", "  ", "\n", "\t", ".", "!!", "é", "😀", "7", "'s", "X"]
    return odd + ["".join(rng.choices(signs, k=rng.randrange(1, 60))) for _ in range(150)]


def _expected(texts):
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    tables = T.aligner(*PATHS)
    facts, documents = [], Counter()
    for text in texts:
        sides = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        parts = [[table[i] for i in ids] for table, ids in zip((tables.first_bytes, tables.second_bytes), sides)]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            facts.append(None)
            continue
        spans = []
        for ids, held in zip(sides, parts):
            ends = np.cumsum([len(x) for x in held]).tolist()
            spans.append(list(zip(ids, [0, *ends], ends)))
        links = [(a, b) for a, low, high in spans[0] for b, start, end in spans[1] if low < end and start < high]
        shared = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in spans)
                          for low, high in zip([0, *shared], shared))
        facts.append((len(sides[0]), len(sides[1]), len(shared), links, groups))
        documents.update(set(links))
    best = Counter()
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else (
        *f[:3], len(f[3]), sum(documents[x] == best[x[0]] for x in f[3]), sum(documents[x] for x in f[3]),
        hashlib.sha256(f[4].encode()).hexdigest()) for f in facts]


@pytest.mark.parametrize("frequent", [T.FREQUENT_PAIRS, 20])
def test_alignment_matches_whole_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(T, "FREQUENT_PAIRS", frequent)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_a int, pairs string").repartition(5)
    got = {r["doc_id"]: tuple(r)[1:] for r in T.align_tokens(docs, *PATHS).collect()}
    for i, want in enumerate(_expected(texts)):
        assert got[i] == want, (i, texts[i])


def test_repeated_rows_null_ids_and_no_rows(spark):
    schema = "doc_id string, text string"
    rows = spark.createDataFrame([("a", "of the"), ("a", "of the"), (None, "of the"), (None, None)], schema)
    got = sorted(tuple(r) for r in T.align_tokens(rows, *PATHS).select("count_sum", "n_links").collect())
    assert got == [(0, 0), (6, 2), (6, 2), (6, 2)]
    assert T.align_tokens(rows.limit(0), *PATHS).count() == 0


def test_runs_merge_in_order_of_the_first_id():
    rng = np.random.default_rng(3)
    total, runs = Counter(), []
    for _ in range(6):
        pairs, counts = np.unique(rng.integers(0, 9, 40) << T._ID_BITS | rng.integers(0, 5, 40), return_counts=True)
        total.update(dict(zip(pairs.tolist(), counts.tolist())))
        runs.append(T.pack_run(pairs, counts))
    got = T.merge_runs(runs)
    assert list(zip(got["pair"], got["n"])) == sorted(total.items())
    for _, rows in got.groupby(got["pair"] // (1 << T._ID_BITS)):
        assert (rows["best"] == (rows["n"] == rows["n"].max())).all()


def test_long_texts_are_cut_without_changing_ids(monkeypatch):
    text = " ".join(_texts()[25:]) * 3
    plain = T.Aligner(*PATHS).encode([text])
    monkeypatch.setattr(T, "_PART", 50)
    assert T.Aligner(*PATHS).encode([text])["rows"] == plain["rows"]


def test_a_very_long_word_takes_no_quadratic_time():
    start = time.perf_counter()
    T.Aligner(*PATHS).encode(["ab" * 300_000])
    assert time.perf_counter() - start < 20
