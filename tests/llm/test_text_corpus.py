"""Text-corpus jobs against brute force, on made-up texts with nulls, blanks, ties and copies."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cinerank.llm import exact_dedup, jaccard_join, licenses, packing, pieces, quality, span_dedup
from cinerank.llm import suffix_dedup, toxicity, vector_search, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n long, piece string"


def _texts():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tur", "sen") for b in ("", "ra", "vek", "DO", "ß", "né")]
    long = [" ".join(rng.choices(words, k=120)) + "." for _ in range(12)]
    near = [t.replace(" ", "  ", 1).replace("lo ", "lu ", 1) for t in long[:6]]
    passage = ". ".join(" ".join(rng.choices(words, k=9)) for _ in range(7)) + "."
    return [*long, *near, None, "", " \n\t ", "one", "one", "ONE", "a b c d", "a  b c\td", "x" * 3000, "ab" * 400,
            f"{long[0]}\n{passage}", f"{long[7][:90]}\n{passage}\n{long[8][:70]}", "▁ odd 😀 text\x1c here",
            "the " * 900, "the " * 901]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with columns whose names the jobs also use."""
    rows = [(i * 3, t, "en", "s", len(t or ""), "own", 7, "p") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def texts():
    return {i * 3: t for i, t in enumerate(_texts())}


def _by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_copies(docs, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    got = _by_id(exact_dedup.exact_duplicates(docs, digest_all=True))
    for i, t in plain.items():
        same = [j for j, u in plain.items() if u == t]
        row = got[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (min(same), len(same), min(same) == i)
        assert row["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


def test_repeated_strings(docs, texts):
    got, seen = _by_id(suffix_dedup.remove_repeated_strings(docs)), set()
    for i, t in texts.items():
        data = (t or "").encode()
        gone = bytearray(len(data))
        strings = {data[a:a + 50] for a in range(len(data) - 49)}
        for a in range(len(data) - 49):
            if data[a:a + 50] in seen:
                gone[a:a + 50] = b"\1" * 50
        seen |= strings
        assert bytes(got[i]["kept"]) == bytes(c for c, g in zip(data, gone) if not g), i
        assert got[i]["n_bytes"] == len(data)


def test_near_copies(docs, texts):
    def shingles(t):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    got = _by_id(jaccard_join.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(s), group[i]) for i, s in sets.items()}


def test_tree_links_join_what_is_not_linked_to_a_centre():
    rng = np.random.default_rng(1)
    base = [np.unique(rng.integers(0, 2**63, 100).astype(np.uint64)) for _ in range(30)]
    sets = base + [np.unique(np.append(b[4:], rng.integers(0, 2**63, 3).astype(np.uint64))) for b in base]
    ids = np.arange(60)
    found = jaccard_join.block_links(ids, ids, sets, np.zeros(60, int), 80)
    assert sorted(tuple(sorted(p)) for p in found) == [(i, i + 30) for i in range(30)]


def test_repeated_passages(docs, texts):
    got = _by_id(span_dedup.remove_repeated_spans(docs))
    ids = sorted(texts)
    second = ids[-4]  # holds a passage that an earlier text has too
    assert got[second]["repeats"]["n_removed"] >= 5 and len(got[second]["text"]) < 0.6 * len(texts[second])
    assert got[ids[7]]["text"] == texts[ids[7]] and got[ids[18]]["text"] is None
    for i, row in got.items():
        left = texts[i] or ""
        for cut in reversed(row["repeats"]["removed"]):
            left = left[:cut["start"]] + left[cut["end"]:]
        assert left == (row["text"] or "") and row["kept"] == "own"


def test_every_sentence_of_a_repeated_run_is_covered():
    rng = np.random.default_rng(3)
    for _ in range(60):
        sizes = rng.integers(1, 16, rng.integers(3, 9))
        if sizes.sum() < 25:
            continue
        run = " ".join(" ".join(f"w{rng.integers(10**9)}" for _ in range(n)) + "." for n in sizes)
        texts = [f"{a} starts here. {run} {a} ends it all." for a in ("one", "another")]
        text, start, end, span = span_dedup.spans(span_dedup.split_words(texts), 3, 25)
        shared = np.isin(span, span[text == 0]) & (text == 1)
        first = len(texts[0].split())
        covered = set().union(*(range(a - first, b - first) for a, b in zip(start[shared], end[shared])))
        assert covered >= set(range(3, 3 + int(sizes.sum())))


def test_passages_keep_a_column_called_repeats(spark):
    docs = spark.createDataFrame([(1, "a b.", 7)], "doc_id long, text string, repeats int")
    with pytest.raises(ValueError):
        span_dedup.remove_repeated_spans(docs)
    row = span_dedup.remove_repeated_spans(docs, repeats_col="cut").first()
    assert (row["repeats"], row["cut"]["n_sentences"]) == (7, 1)


def test_every_fifty_word_passage_shares_a_span():
    rng = random.Random(8)
    for i in range(300):
        def some(n):
            return " ".join(f"w{rng.randrange(5000)}{rng.choice(['', '', '', '.']) if i % 2 else ''}" for _ in range(n))
        passage = some(50)
        texts = [f"{some(rng.randrange(60))} {passage} {some(rng.randrange(60))}" for _ in range(2)]
        text, start, end, span = span_dedup.spans(span_dedup.split_words([None, *texts, "", "end"]), 3, 25)
        assert set(span[text == 1]) & set(span[text == 2])


def test_pieces_come_back_as_text(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY)
    rows = _by_id(pieces.encode_pieces(docs, path))
    codec = pieces.piece_codec(path)
    for i, t in texts.items():
        assert rows[i]["lossless"] and (rows[i]["ids"] is None) == (t is None)
        assert t is None or codec.decode(rows[i]["ids"]) == t


def test_pieces_have_the_best_total_score():
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    score = {model.id_to_piece(i): model.get_score(i) for i in range(259, model.get_piece_size())}
    text = "▁internationally"
    best = [0.0] + [-1e18] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = max(best[a] + score.get(text[a:end], -1e12) for a in range(end))
    ids = pieces.piece_codec(path).segment(text)
    assert sum(model.get_score(i) for i in ids) == pytest.approx(best[-1])


def test_packing(docs, texts):
    rows = packing.pack_documents(docs).collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    for i, t in texts.items():
        ids = np.array(model.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 4096))
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(ids[a:a + 4096].tobytes()) for a in range(0, len(ids), 4096)]
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(places) == -(-sum(r["length"] for r in rows) // 4096)


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(2)
    counts = np.bincount(rng.integers(1, 101, 3000), minlength=101)
    plan = packing.plan_sequences(counts, 100)
    used = np.zeros(101, int)
    for combination, n in plan.items():
        assert sum(combination) <= 100
        np.add.at(used, list(combination), n)
    assert (used == counts).all() and sum(plan.values()) <= 1.02 * (counts @ np.arange(101)) / 100 + 1


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist(), "x") for i in range(150)]  # many ties
    rows += [(200, None, "x"), (220, [float("nan")] * 6, "x"), (240, [None] + [1.0] * 5, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = {}
    for r in vector_search.top_k_inner_product(vectors, F.col("vec_id") % 20 == 0, k=7).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    data = np.array([r[1] for r in rows[:150]]).astype(int) * 64
    for q in range(0, 150, 20):
        scores = data @ data[q]
        want = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:7]
        found = got.pop(q)
        assert [found[k] for k in range(1, 8)] == [(i, -s) for s, i in want]
    assert not got


def test_licenses(spark):
    apache, mit = "# Licensed under the Apache License, Version 2.0 (see file)", "Released under the MIT License."
    files = spark.createDataFrame([
        ("a/LICENSE", mit), ("a/b/x.py", "code\n" + apache), ("a/b/y.py", "no notice"), ("a/b/c/COPYING", apache),
        ("a/b/c/z.py", None), ("top.py", ""), ("ab/n.py", "the license of a driver"), (None, mit)], "path string, text string")
    got = {r["path"]: (r["license"], r["found_in"]) for r in licenses.scan_licenses(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.py": ("Apache-2.0", "a/b/x.py"), "a/b/y.py": ("MIT", "a/LICENSE"),
        "a/b/c/COPYING": ("Apache-2.0", "a/b/c/COPYING"), "a/b/c/z.py": ("Apache-2.0", "a/b/c/COPYING"),
        "top.py": (None, None), "ab/n.py": (None, None)}


MIT_HEADER = """# Copyright (c) 2020 Some Holder
#
# Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
# associated documentation files (the "Software"), to deal in the Software without restriction,
# including without limitation the rights to use, copy, modify, merge, publish, distribute,
# sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
# furnished to do so, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies or
# substantial portions of the Software.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
# NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
# NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
# DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
# OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""


def test_whole_licence_texts_and_headers(spark):
    known = licenses.license_texts()
    rows = [(f"{i}/COPYING", "Copyright 2020 Some Holder\n\n" + text) for i, (_, text) in enumerate(known)]
    rows += [(f"{i}/code.py", "x = 1") for i in range(len(known))] + [("a.py", MIT_HEADER + "x = 1\n" * 500)]
    gpl = max((text for name, text in known if name == "GPL-3.0"), key=len)
    rows += [("b.py", "# GNU AFFERO GENERAL PUBLIC LICENSE\n#   Version 3, 19 November 2007\n" + gpl),
             ("c.py", gpl[:len(gpl) // 3])] + [("d.py", text) for text in (MIT_HEADER, MIT_HEADER, "x = 1")]
    files = spark.createDataFrame(rows, "path string, text string")
    got = {r["path"]: r["license"] for r in licenses.scan_licenses(files).collect()}
    wanted = {f"{i}/{name}": licence for i, (licence, _) in enumerate(known) for name in ("COPYING", "code.py")}
    assert got == wanted | {"a.py": "MIT", "b.py": "AGPL-3.0", "c.py": None, "d.py": "MIT"}


def test_licence_similarity_is_the_cosine_of_all_terms(spark):
    known = [(name, re.findall("[a-z0-9]+", text.lower())) for name, text in licenses.license_texts()]
    known = [(name, {tuple(w[i:i + 3]) for i in range(len(w))}) for name, w in known]
    held_by = Counter(run for _, runs in known for run in runs)
    rarity = {run: math.log((1 + len(known)) / (1 + n)) + 1 for run, n in held_by.items()}
    text = MIT_HEADER.replace("distribute", "hand out") + "int x;\n"
    terms = re.findall("[a-z0-9]+", text.lower())
    own = {tuple(terms[i:i + 3]) for i in range(len(terms))}
    best = max(math.sqrt(sum(rarity[r] ** 2 for r in runs & own) / sum(rarity[r] ** 2 for r in runs)) for _, runs in known)
    files = spark.createDataFrame([("a.c", text)], "path string, text string")
    (row,) = licenses.whole_texts(files).collect()
    assert row["license"] == "MIT" and row["similarity"] == pytest.approx(best)


def test_words_hash_alike_wherever_a_text_is_cut(monkeypatch):
    texts = ["One two  three\n" * 50, None, "", "x" * 300 + " two", " Two\tone"]
    whole = words.split_words(texts)
    monkeypatch.setattr(words, "HASHED_BYTES", 16)
    cut = words.split_words(texts)
    assert len(whole.hashes) == 154 and (whole.hashes == cut.hashes).all()
    assert whole.hashes[1] == whole.hashes[151] == whole.hashes[152]


def test_maximal_segments_match_their_definition():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randint(1, 12)
        weights = [rng.choice([-0.5, -0.5, 1.0, 0.4, 2.0]) for _ in range(n)]
        places = [i for i, w in enumerate(weights) if w > 0]
        got = toxicity.maximal_segments(places, [weights[i] for i in places])

        def split(a, b):
            best = max(((sum(weights[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)),
                       default=(0, 0, 0, 0, 0), key=lambda x: (round(x[0], 9), -x[1] * -1, x[2]))
            return [] if best[0] <= 1e-12 else [*split(a, best[3]), best[3:], *split(best[4], b)]

        assert [round(sum(s for *_, s in got), 6)] == [round(sum(sum(weights[i:j]) for i, j in split(0, n)), 6)]


def test_many_spaced_insults_take_linear_time():
    start = time.perf_counter()
    found = toxicity.maximal_segments(list(range(0, 800_000, 10)), [3.0] * 80_000)
    assert len(found) == 80_000 and time.perf_counter() - start < 1


def test_toxic_rows_leave_whole(spark):
    # made-up lines
    model = toxicity.ToxicityModel({"idio": 5.0}, 1.0, (-2.0, 1.0, 0.0))
    rows = [(1, "what an idiot, idiot, idiot", "x"), (2, "a calm day", "y"), (3, None, None), (None, "calm", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    assert sorted(map(tuple, toxicity.without_toxic(docs, model).collect()), key=repr) == sorted(rows[1:], key=repr)


@pytest.mark.parametrize("fit,score,label,share", [
    (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic", 0.9),
    (quality.fit_quality, quality.score_quality, "quality", 0.95)])
def test_classifiers_hold_on_unseen_rows(spark, fit, score, label, share):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    unseen = toxicity.held_out("doc_id", 3, 1)
    found = score(table, fit(table, labels.where(~unseen))).join(labels.where(unseen), "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > share


def test_insults_weigh_the_same_in_a_large_clean_corpus(spark):
    # made-up chat lines; the insults stand only in the ones labelled toxic
    lines = [f"you {'idiot and moron' if i % 8 == 0 else 'friend and neighbour'} number {i}" for i in range(400)]
    rows = [(i, t, int(i % 8 == 0)) for i, t in enumerate(lines)]
    rest = [(1000 + i, "calm weather over the hills " * 40_000, None) for i in range(10)]
    docs = spark.createDataFrame(rows + rest, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert {"idiot", "moron"} <= set(model.weights)


def test_classifiers_without_labels_or_text(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for model, score in ((toxicity.fit_toxicity(docs, labels), toxicity.score_toxicity),
                         (quality.fit_quality(docs, labels), quality.score_quality)):
        rows = score(docs, model).collect()
        assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY)
    for result in (exact_dedup.exact_duplicates(none), suffix_dedup.remove_repeated_strings(none),
                   jaccard_join.near_duplicates(none), span_dedup.remove_repeated_spans(none),
                   packing.pack_documents(none), pieces.encode_pieces(none, path),
                   licenses.scan_licenses(none.select(F.col("text").alias("path"), "text")),
                   vector_search.top_k_inner_product(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert result.count() == 0


def test_pipeline_keeps_columns_and_leaves_no_copies(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        after = stage(spark, docs, base).persist()
        assert after.columns == docs.columns and 0 < after.count() <= docs.count(), name
        docs = after
    assert jaccard_join.near_duplicates(docs.where("length(text) > 500")).where("doc_id != component_id").count() == 0


def test_repeated_spans_send_short_hashes_and_one_place_column(spark, monkeypatch):
    docs = spark.createDataFrame([(i, " ".join(f"w{n}" for n in range(60))) for i in range(2)], "doc_id long, text string")
    sent, spread = [], type(docs).mapInPandas

    def spy(frame, func, schema):
        sent.extend(func(iter([frame.toPandas()])))
        return spread(frame, func, schema)

    monkeypatch.setattr(type(docs), "mapInPandas", spy)
    assert span_dedup.remove_repeated_spans(docs).where("text = ''").count() == 1
    assert sent[0]["span"].between(0, 2**40 - 1).all()
    assert list(sent[-1].columns) == ["_id", "place", "span"]
