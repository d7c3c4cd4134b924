import random
import re

import pytest

from tradelens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    words, hit, found = fold(text), set(), set()
    for name, item in items:
        pattern = fold(item)
        length = min(window, len(pattern))
        for i in range(len(pattern) - length + 1 if length else 0):
            for j in range(len(words) - length + 1):
                if words[j : j + length] == pattern[i : i + length]:
                    hit |= set(range(j, j + length))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("words_per_pass", [500_000, 6])
def test_matches_brute_force(spark, monkeypatch, words_per_pass):
    monkeypatch.setattr(decontamination, "WORDS_PER_PASS", words_per_pass)
    rng = random.Random(5)
    # Made up for the test: few distinct words, so that windows recur and overlap.
    def text(n):
        return "".join(rng.choice(["A", "b", "c!", "é", "9"]) + rng.choice([" ", "-", "\n", "\x7f "]) for _ in range(n))

    items = [(1, text(9)), (2, text(5)), (10, text(2)), (3, "b"), (4, ""), (5, None), (6, text(9)), (7, "... !")]
    texts = [text(n) for n in (0, 1, 3, 8, 40, 200)] + [None, "", items[0][1], items[0][1] + " zz " + items[6][1]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_benchmark_text(docs, benchmark, window=4)
    expected = {i: brute_force(t, items, 4) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_benchmark_text(docs, nothing).collect()] == [(1, 2, 0, [])]
    assert decontamination.find_benchmark_text(docs.limit(0), nothing).count() == 0


def test_rows_that_share_a_key_stay_apart_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "WORDS_PER_PASS", 3)
    docs = spark.createDataFrame([(1, "a b c"), (1, "d e f x"), (None, "a b c"), (None, "-")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c"), (2, "d e f"), (3, "g h i")], "item_id long, text string")
    got = sorted(map(repr, map(tuple, decontamination.find_benchmark_text(docs, benchmark).collect())))
    assert got == sorted(map(repr, [(1, 3, 3, ["1"]), (1, 4, 3, ["2"]), (None, 3, 3, ["1"]), (None, 0, 0, [])]))
