import random
import re
import time

from pyspark.sql import functions as F

from tradelens.llm import jobs, personal_data

# The plain forms of the four kinds.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def test_regular_forms_equal_the_plain_patterns(spark):
    # All addresses and numbers are made up for the test.
    rng = random.Random(3)
    pieces = ["a", "b.c", "@", "x@y.zz", ".", "_", "-", " ", "1", "23", "255", "256", "0.0.0.0", "+1 (555) 010-9999", "+", "(", ")"]
    pieces += ["4111 1111-1111 1111", "4111111111111111", "é", "漢😀", "\n", "000", "%", "a@b.c_x@d.e"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += ["", None, "7" * 50_000, "a" * 100_000 + "@", "1 " * 30_000, "+1" * 5_000, "x@y.z " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.find_personal_data(docs).select("record.doc_id", "regular", "spans").collect()
    assert len(rows) == len(texts)
    for row in rows:
        if row.doc_id == 1503:  # quadratic for the plain pattern
            assert row.regular == []
            continue
        assert [tuple(span) for span in row.regular] == expected(texts[row.doc_id] or ""), texts[row.doc_id]
        assert set(row.regular) <= set(row.spans)


def test_contexts_reveal_irregular_values(spark):
    # Made-up phone numbers; the last two lack the form that the patterns check.
    texts = [f"call me, phone: +1 555 010 {n:04}" for n in range(30)] + ["my phone: 555-0100-77 ok", "order 555-0100-99"]
    docs = spark.createDataFrame([(t, "x", i) for i, t in enumerate(texts)], "text string, regular string, row int")
    found = personal_data.find_personal_data(docs)
    masked = found.select("record.row", personal_data.mask(F.col("record.text"), F.col("spans")).alias("text"))
    texts = {r.row: r.text for r in masked.collect()}
    assert texts[0] == "call me, phone: <phone>"
    assert texts[30] == "my phone: <phone> ok"
    assert texts[31] == "order 555-0100-99"


def test_numbers_that_fail_their_check_are_no_cards(spark):
    # Made-up card numbers. The last one has a wrong check digit.
    numbers = [n for n in range(4000_0000_0000_0000, 4000_0000_0000_0400) if luhn(str(n))]
    docs = spark.createDataFrame([(f"paid by card {n}",) for n in [*numbers, numbers[0] + 1]], "text string")
    rows = personal_data.find_personal_data(docs).collect()
    assert sum(len(row.spans) for row in rows) == len(numbers)


def test_words_before_any_number_tell_nothing(spark):
    # Made-up numbers: `the` stands before phone numbers, and before other ones.
    texts = [f"the +1 555 010 {n:04}" for n in range(30)] + [f"the {n} houses" for n in range(30)] + ["the 555-0100-77"]
    rows = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert sum(len(row.spans) for row in rows) == 30


def test_contexts_add_no_false_finds_to_given_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    found = personal_data.find_personal_data(docs)
    added = found.select("record.text", F.explode(F.array_except("spans", "regular")).alias("span"))
    values = [(row.span.kind, row.text[row.span.start : row.span.end]) for row in added.collect()]
    digits = [re.sub("[^0-9]", "", value) for kind, value in values if kind == 2]
    assert all(map(luhn, digits))
    assert len(values) <= 7  # one in a hundred of those found by form


def test_time_grows_with_the_number_of_matches(spark):
    def seconds(count):
        docs = spark.createDataFrame([(" ".join(f"a{n}@b.cc" for n in range(count)),)], "text string")
        started = time.perf_counter()
        assert len(personal_data.find_personal_data(docs).first().spans) == count
        return time.perf_counter() - started

    seconds(100)
    assert seconds(16_000) < 3 * seconds(8_000) + 2


def test_no_rows(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "text string")).count() == 0


def test_the_search_of_documents_passes_on_no_texts(spark, tmp_path, monkeypatch):
    # Made-up texts and addresses.
    rows = [(1, "write to a.b@c.org"), (1, "write to a.b@c.org"), (None, "10.0.0.1"), (2, None), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    carried = {}

    def noting(df, name):
        carried[name] = df.schema
        return stored(df, name)

    stored = personal_data.stored
    monkeypatch.setattr(personal_data, "stored", noting)
    found = jobs.find_personal_data_in_documents(spark, str(tmp_path)).collect()
    assert carried["personal-data"]["record"].dataType.names == ["doc_id"]
    assert sorted((str(r.doc_id), r.spans) for r in found) == [
        ("1", "email:9:18"), ("1", "email:9:18"), ("2", ""), ("3", ""), ("None", "ip:0:8"),
    ]
