import random
import re

import pytest

from tradelens.llm.components import connected_components
from tradelens.llm.near_duplicates import group_near_duplicates


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def brute_force(texts, n, percent):
    sets = {key: shingles(text, n) for key, text in texts.items()}
    group = {key: key for key in texts}

    def find(key):
        while group[key] != key:
            key = group[key]
        return key

    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            common = len(sets[a] & sets[b])
            if sets[a] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    return {key: (len(sets[key]), find(key)) for key in texts}


@pytest.mark.parametrize("n,percent", [(3, 85), (5, 80)])
def test_matches_brute_force(spark, n, percent):
    rng = random.Random(n)
    vocabulary = [f"W{i}" for i in range(500)]
    texts = []
    for size in (1, 2, 3, 9, 30, 120, 400):
        for _ in range(3):
            words = rng.choices(vocabulary, k=size)
            texts.append(" ".join(words))
            for _ in range(12):  # copies that drift away from the first, some past the threshold
                for _ in range(rng.randint(0, 1 + size // 60)):
                    words[rng.randrange(size)] = rng.choice(vocabulary)
                texts.append("\n".join(words).lower())
    texts += [None, "", "  ", "É a", "é a", texts[0]]
    rng.shuffle(texts)
    texts = dict(enumerate(texts, 3))
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, bands string")
    rows = group_near_duplicates(docs, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, n, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_repeated_and_null_keys_and_no_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "x y z"), (None, "a b c d"), (7, "x y z"), (8, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in group_near_duplicates(docs).collect())
    assert got == [("1", "1", True)] * 3 + [("7", "1", False), ("8", "1", False), ("None", "None", True)]
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_paths_stars_and_rings(spark):
    links = [(i + 1, i) for i in range(100, 160)] + [(1, i) for i in range(2, 50)] + [(200, 201), (201, 202), (202, 200)]
    links += [(300, 300), (None, 4), (200, 201)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 50)} | {i: 200 for i in (200, 201, 202)}
    assert sorted(map(tuple, rows)) == sorted(expected.items())
