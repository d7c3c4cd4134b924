"""The JVM-side CSV field parser against Python's csv module."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradelens.functions.csv import csv_fields, parse_double, parse_int, unquote

text = st.text(alphabet=st.sampled_from(list('ab ,"é1-.')), max_size=8)
SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _line(fields):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(fields)
    return out.getvalue()


@SETTINGS
@given(st.lists(st.lists(text, min_size=1, max_size=6), min_size=1, max_size=10))
def test_fields_round_trip(spark, rows):
    lines = [_line(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    parsed = df.select("i", F.transform(csv_fields(F.col("line")), lambda f: unquote(f)).alias("f"))
    got = {r["i"]: r["f"] for r in parsed.collect()}
    for i, fields in enumerate(rows):
        if fields == [""]:
            # A lone empty field is written as `""`, which reads back as "".
            continue
        expected = [None if f == "" else f for f in fields]
        assert got[i] == expected, (lines[i], got[i], expected)


NUMBERS = ["1", "+2", "-3", "007", "2147483647", "2147483648", "1.5", " 2 ", "1e3", "NA", "-", "", "nan", "NaN", "-Inf", "Infinity", "1.5d", ".5", "5."]


def test_number_parsing_rules(spark):
    df = spark.createDataFrame([(t,) for t in NUMBERS], "t string")
    rows = df.select("t", parse_int(F.col("t")).alias("i"), parse_double(F.col("t")).alias("d")).collect()
    got = {r["t"]: (r["i"], r["d"]) for r in rows}
    assert got["+2"] == (2, 2.0) and got["007"] == (7, 7.0)
    assert got["2147483648"][0] is None and got["2147483648"][1] == 2147483648.0
    assert got["1.5"] == (None, 1.5) and got[" 2 "] == (None, 2.0) and got["1e3"] == (None, 1000.0)
    for word in ("NA", "-", "", "nan", "1.5d"):
        assert got[word] == (None, None), word
    assert got["NaN"][1] != got["NaN"][1]
    assert got["-Inf"][1] == float("-inf") and got["Infinity"][1] == float("inf")
    assert got[".5"][1] == 0.5 and got["5."][1] == 5.0
