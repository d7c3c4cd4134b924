import os

import pytest
import tiktoken

from tradelens.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


# Made up for the test: white space of all kinds, control characters, no spaces.
TEXTS = [
    None, "", " ", "it's  a \n\n test\t\x1c\x1f!\x1f 123 ... \u3000漢字 é", "x" * 900, "don't stop " * 90,
    "漢字かな" * 70 + "\n end", "a\n \n b" * 120, "!\x1f!" * 100 + " \n " + "?? '' 's" * 40, "w " * 400 + " " * 300 + "z",
]


@pytest.mark.parametrize("chunk,overlap", [(11, 2), (64, 20), (10_000, 100)])
def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks_file, chunk, overlap):
    coder = tiktoken.Encoding(
        "whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_file), special_tokens={}
    )
    rows = [(i, text, [i]) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, ids array<int>")
    encoded = byte_bpe.encode(docs, ranks_file, chunk=chunk, overlap=overlap)
    got = sorted((r.doc_id, r.ids) for r in encoded.collect())
    expected = [(i, coder.encode_ordinary(text or "")) for i, text in enumerate(TEXTS)]
    assert got == expected + expected[-1:]
    decoded = byte_bpe.decode(encoded, ranks_file).collect()
    assert all(bytes(r.decoded).decode() == (TEXTS[r.doc_id] or "") for r in decoded)


def test_empty_table(spark, ranks_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(docs, ranks_file), ranks_file).count() == 0
