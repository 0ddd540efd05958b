"""Counts of the quality rules against plain Python, and the order in which rules run."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cinerank.llm import quality_rules as Q


def _texts():
    rng = random.Random(9)
    words = ["river", "mountain", "Weather", "naïve", "stone", "of", "the", "old", "grey", "wind", "ß1", "travel"]
    passage = " ".join(rng.choices(words, k=11))
    plain = [" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(40)]
    lines = "\n".join(rng.choices(["a line here", "another  one", " ", "", "third\tline"], k=30))
    return [None, "", " \n\t\r ", "one", "x " * 8, "x " * 9, f"{passage} middle {passage}", f"{passage} {passage}\x0b{passage}",
            lines, "\r\n".join([plain[0]] * 3), *plain, *[f"{t} # {passage}\n{passage} * $ 😀" for t in plain[:9]],
            # made-up junk: signs after each word, and shouting
            " ".join(f"{w}***" for w in words * 4), " ".join(rng.sample(words * 3, 30)).upper()]


def test_counts_match_plain_python(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 3, "own") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words int, kept string").repartition(3)
    got = {r["doc_id"]: r for r in Q.apply_quality_rules(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[a:a + 8]) for a in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {p for a, w in enumerate(windows) if often[w] > 1 for p in range(a, a + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert tuple(got[i])[1:7] == want, text
        assert not (got[i]["kept"] and got[i]["base_failed"])
    assert not any(got[i]["kept"] for i in (len(texts) - 2, len(texts) - 1))
    assert sum(r["kept"] for r in got.values()) > 15


def test_order_changes_no_verdict(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(_texts())), "doc_id long, text string")
    kept = []
    for turn in (1, -1):
        monkeypatch.setattr(Q, "measured_order", lambda sample, rules, turn=turn: list(rules)[::turn])
        kept.append({r["doc_id"] for r in Q.apply_quality_rules(docs).where("kept").collect()})
    assert kept[0] == kept[1]


def test_rules_run_by_rejections_for_their_cost():
    # rule 0 rejects 10 documents, rule 1 the same and 5 more at four times the cost, rule 2 only 6 others
    patterns = {0b011: 10, 0b010: 5, 0b100: 6, 0: 100}
    assert Q.best_order(patterns, [1.0, 4.0, 1.0]) == [0, 2, 1]
    assert Q.best_order(patterns, [1.0, 1.0, 1.0]) == [1, 2, 0]
    assert Q.best_order({}, [2.0, 1.0]) == [1, 0]


def test_no_rows_and_no_python_in_the_plan(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    result = Q.apply_quality_rules(none)
    assert result.count() == 0
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_a_long_text_of_repeats_takes_linear_time(spark):
    text = spark.range(1).select(F.lit(1).alias("doc_id"), F.repeat(F.lit("some words come again and again "), 40_000).alias("text"))
    row = Q.text_counts(text).select("n_words", "n_repeat_words").first()
    assert tuple(row) == (240_000, 240_000)
