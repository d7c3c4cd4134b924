import random
import re
from collections import Counter

import pytest

from tradelens.llm import spelling_variants
from tradelens.llm.spelling_variants import count_words, group_spelling_variants, near_words


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_groups(texts, shortest, least, times):
    runs = re.findall("[A-Za-zÀ-ÿ]+", " ".join(t or "" for t in texts))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = {w: n for w, n in Counter(r.translate(lower) for r in runs).items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= times * counts[word]:
            forms[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, n, len(near[word]), form, counts.get(form), root))
    return rows


def random_words(rng, count, letters="abéÀ", lengths=(7, 10)):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(*lengths))) for _ in range(count)]


@pytest.mark.parametrize("block", [4, 2048])
def test_groups_equal_those_found_by_comparing_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block)
    rng = random.Random(block)
    words = random_words(rng, 250)
    texts = [" ".join(rng.choices(words, [1 + 400 // (1 + i) for i in range(len(words))], k=60)) for _ in range(80)]
    texts += [None, "", "x" * 5000, "x" * 5000, "y" + "x" * 4999 + ", " + "y" + "x" * 4999, texts[0]]
    docs = spark.createDataFrame([(t, "extra", 1) for t in texts], "text string, word string, n int")
    rows = group_spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
    expected = expected_groups(texts, 7, 2, 10)
    assert len(rows) == len(expected)
    assert {tuple(row) for row in rows} == expected


def test_forms_lead_to_the_last_of_a_chain(spark):
    counts = [("spellings", 2000), ("spelings", 150), ("spelngs", 12), ("spelngz", 1)]
    docs = spark.createDataFrame([(" ".join([word] * n),) for word, n in counts], "text string")
    roots = {row.word: row.root for row in group_spelling_variants(docs, least=1).collect()}
    assert roots == {word: "spellings" for word, _ in counts}


def test_words_keep_accents_and_lose_only_ascii_capitals(spark):
    docs = spark.createDataFrame([("Ünder-ÜNDER naïveĀNAÏVE 日本x_Xx",)], "text string")
    counts = {row.word: row.n for row in count_words(docs).collect()}
    assert counts == {"Ünder": 2, "naïve": 1, "naÏve": 1, "x": 1, "xx": 1}


def test_tables_without_words(spark):
    assert group_spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert near_words(spark.createDataFrame([("lonely", 3)], "word string, n long")).count() == 0


def test_words_of_one_letter_are_refused(spark):
    with pytest.raises(ValueError):
        group_spelling_variants(spark.createDataFrame([("a b",)], "text string"), shortest=1)
