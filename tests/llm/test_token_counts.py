import os

import pytest

from tradelens.llm.token_counts import WordCounts, count_in_chunks, count_tokens


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Made up for the test: white space of all kinds, a special string, no spaces.
TEXTS = [
    "", " ", "  a  \n\n b\t c 's don't 12345 ... é漢字 x ",
    "one<|endoftext|> two <|endoftext|>", "x" * 700, "word " * 300 + "\n" * 90 + " end", "漢字かな" * 90 + " z" * 200,
    "naïve café " * 60, "a\n" * 200,
]


@pytest.mark.parametrize("text", TEXTS)
@pytest.mark.parametrize("chunk,overlap", [(7, 3), (50, 10), (333, 40)])
def test_chunked_count_equals_whole(tokenizer_file, text, chunk, overlap):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert count_in_chunks(tokenizer, text, chunk, overlap) == len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("remembered", [2, 1000])
def test_count_by_words_equals_whole(tokenizer_file, remembered):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    words = WordCounts(tokenizer, remembered)
    for text in TEXTS + ["a\u3000 b \xa0 c\x0b\n", "!\x1f ! \x1f", "a\n\n\tb  c \n"]:
        assert words.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_rows_with_nulls_repeats_and_clashing_columns(spark, tokenizer_file):
    long = "many words here " * 20_000
    rows = [(1, "a b", 9), (1, "a b", 9), (None, None, None), (3, "", 0), (4, long, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, count_tokens(docs, tokenizer_file).collect()), key=repr)
    assert got == sorted([(1, 3, 2), (1, 3, 2), (None, 0, 0), (3, 0, 0), (4, len(long), 60_001)], key=repr)
    assert count_tokens(docs.limit(0), tokenizer_file).count() == 0
