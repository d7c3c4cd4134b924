import os
import random
from collections import Counter

import numpy as np
import pytest

from tradelens.llm.storage import stored
from tradelens.llm.token_alignment import Aligner, align_tokens, score_links, shared_ends

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

TEXTS = [
    None,
    "",
    " ",
    "plain words, aligned one by one",
    "  two  spaces \n\n and\tlines\n of all   kinds  ",
    "naïve façade, 日本語テキスト and 🙂🙂",
    "<|endoftext|> and <s> are plain text here </s>",
    "a piece sign ▁ is read back as a space",
    "non breaking spaces   and \x1c controls",
    "plain words, aligned one by one",
    "x" * 3000,
]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(*FILES)


def ends(parts):
    at, found = 0, []
    for part in parts:
        at += len(part)
        found.append(at)
    return found


def plain_alignment(aligner, text):
    """The groups of a text tokenised at once, with every byte tried as a cut."""
    ids = next(aligner.tokens([f" {text}"])) if text else None
    if ids is None:
        return [], [], []
    a, b = ids
    ends_a, ends_b = ends([aligner.bytes_a[i] for i in a]), ends([aligner.bytes_b[i] for i in b])
    groups, last = [], 0
    for cut in range(1, len(f" {text}".encode()) + 1):
        if cut in ends_a and cut in ends_b:
            inside = [[i for i, end in zip(ids, at) if last < end <= cut] for ids, at in ((a, ends_a), (b, ends_b))]
            groups.append(tuple(inside))
            last = cut
    return a, b, groups


def test_cuts_are_the_common_ends():
    rng = random.Random(5)
    texts, start = [], 0
    for _ in range(300):
        last = rng.randint(1, 60)
        inner = [sorted({*rng.sample(range(1, last + 1), rng.randint(0, last)), last}) for _ in range(2)]
        texts.append([[start + end for end in ends] for ends in inner])
        start += last
    a, b = (np.concatenate([text[i] for text in texts]) for i in range(2))
    in_a, in_b = shared_ends(a, b, *(np.array([len(text[i]) for text in texts]) for i in range(2)))
    assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_alignment_equals_that_of_texts_tokenised_at_once(spark, aligner):
    docs = spark.createDataFrame([(i % 4, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string")
    rows = score_links(stored(align_tokens(docs, *FILES), "aligned")).collect()

    plain = [plain_alignment(aligner, text) for text in TEXTS]
    counts = Counter((a[-1], b[-1]) for *_, groups in plain for a, b in groups)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = []
    for i, (a, b, groups) in enumerate(plain):
        links = [(x[-1], y[-1]) for x, y in groups]
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        best = sum(counts[link] == highest[link[1]] for link in links)
        expected.append((i % 4, len(a), len(b), len(groups), written, len(links), best, sum(counts[x] for x in links)))
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_texts_that_a_tokenizer_changes_have_no_tokens(aligner):
    assert aligner.align([""]).groups == [""]
    found = aligner.align(["a ▁ b", "", "a b"])
    assert [x.tolist() for x in (found.n_a, found.n_b, found.n_groups)] == 3 * [[0, 0, 2]]
    assert found.groups[:2] == ["", ""] and found.n_different.tolist() == [0, 0, 2]
    assert aligner.align(["b a", "a b"]).groups[1] == found.groups[2]


@pytest.mark.parametrize("text", ["one space ends this ", "and  this ", "a", "a ", "a  ", " ", "a\n ", "a \n"])
def test_texts_keep_the_space_at_their_end(aligner, text):
    a, b, groups = plain_alignment(aligner, text)
    found = aligner.align([text])
    assert groups and (found.n_a, found.n_b, found.n_groups) == ([len(a)], [len(b)], [len(groups)])
    assert found.groups[0] == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)


def test_words_are_tokenised_once_whatever_marks_follow():
    aligner = Aligner(*FILES)
    aligner.align(["one two, one, two. one!\none two***"])
    assert sorted(aligner.known) == ["\n", " one", " two", "!", "***", ",", ".", "one"]


def test_mixed_words_marks_and_spaces_align_as_whole_texts(aligner):
    rng = random.Random(7)
    words = ["it", "é", "ß", "12", "²", "日本", "\u0301", "\u0338"]
    bits = [*words, " ", " ", "  ", "\n", "\t", "\x1c", ".", ",", "=", "'s", "'", "_", "’"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 12))) for _ in range(256)]
    plain = [plain_alignment(aligner, text) for text in texts]
    found = aligner.align(texts)
    assert found.n_a.tolist() == [len(a) for a, *_ in plain] and found.n_b.tolist() == [len(b) for _, b, _ in plain]
    written = [";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups) for *_, groups in plain]
    assert all(written) and found.groups == written


def test_words_of_documents_align_as_whole_texts(spark, data_dir, aligner):
    for row in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(60).collect():
        a, b, groups = plain_alignment(aligner, row.text[:3000])
        found = aligner.align([row.text[:3000]])
        assert (found.n_a, found.n_b, found.n_groups) == ([len(a)], [len(b)], [len(groups)])
        assert found.groups[0] == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert found.times.sum() == len(groups)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_links(stored(align_tokens(docs, *FILES), "aligned")).count() == 0
