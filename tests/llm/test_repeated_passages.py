import random
import re

import pytest

from tradelens.llm.repeated_passages import remove_repeated_passages


def brute_force(texts, window):
    seen, result = set(), {}
    for key in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[key] or "")
        gone = set()
        for start in range(len(words) - window + 1):
            sequence = tuple(words[start : start + window])
            if sequence in seen:
                gone |= set(range(start, start + window))
            seen.add(sequence)
        result[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return result


@pytest.mark.parametrize("window", [3, 6, 20, 23])
def test_matches_brute_force(spark, window):
    rng = random.Random(window)
    passages = [[f"w{rng.randrange(900)}" for _ in range(rng.randint(5, 70))] for _ in range(12)]
    texts = []
    for _ in range(80):
        parts = [rng.choice(passages)[rng.randrange(4) :] if rng.random() < 0.5 else [f"u{rng.randrange(99)}"] * rng.randint(1, 30) for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice([" ", "\n", "\t\r "]).join(w for part in parts for w in part))
    texts += [None, "", "é漢 A a", texts[0], "a " * 300]
    texts = dict(enumerate(texts, -5))
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, starts int")
    rows = remove_repeated_passages(docs, window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == brute_force(texts, window)


def test_repeated_and_null_keys_and_no_rows(spark):
    text = " ".join(map(str, range(25)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [("1", 0), ("1", 25), ("2", 25), ("None", 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_texts_that_share_a_key_keep_what_is_their_own(spark):
    passage, own = (" ".join(f"{kind}{i}" for i in range(30)) for kind in "pq")
    docs = spark.createDataFrame([(1, passage), (7, own), (7, passage)], "doc_id long, text string")
    got = {(r.doc_id, r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect()}
    assert got == {(1, 0, passage), (7, 0, own), (7, 30, "")}
