"""Both published summaries on a nine-flow fixture worked out by hand.

The fixture's countries, names and products are made up for the test."""

import math

import pytest

from tradelens.plans.summaries import trade_by_hs_code, trade_summary_per_country
from tradelens.sources.csv_files import raw_to_flows, read_countries, read_products, read_raw_flows

FILES = {
    "BACI_2020.csv": """t,i,j,k,v,q
2020,10,20,010121,1.5,2
2020,10,20,010121,0.5,NA
2020,20,10,010121,4,1
2020,10,30,730411,3,6
2020,40,10,999999,0.25,
""",
    "BACI_2021.csv": """t,i,j,k,v,q
2021,10,10,010121,1,1
2021,98,20,030110,2,1
2021,99,20,030110,5,1
2021,30,40,730411,,1
""",
    "country_codes_1.csv": """country_code,country_name,extra
010,Arland,x
20,"Borland, Rep. of",x
30,Côte Verte,x
40,Dorland,x
50,Never Trades,x
""",
    "product_codes_1.csv": """code,description
010121,"Horses, live"
730411,Steel pipe
030110,
""",
}

COUNTRY_SUMMARY = [
    (2020, 5000, 4250, 750, "Arland"),
    (2020, 4000, 2000, 2000, "Borland, Rep. of"),
    (2020, 0, 3000, -3000, "Côte Verte"),
    (2020, 250, 0, 250, "Dorland"),
    (2021, 1000, 1000, 0, "Arland"),
    (2021, 0, 7000, -7000, "Borland, Rep. of"),
    (2021, 0, 0, 0, "Côte Verte"),
    (2021, 0, 0, 0, "Dorland"),
    (2021, 2000, 0, 2000, None),
    (2021, 5000, 0, 5000, None),
]

PRODUCT_SUMMARY = [
    (2020, 2000, 4000, "Arland", "010121: Horses, live"),
    (2020, 4000, 2000, "Borland, Rep. of", "010121: Horses, live"),
    (2020, 3000, 0, "Arland", "730411: Steel pipe"),
    (2020, 0, 3000, "Côte Verte", "730411: Steel pipe"),
    (2020, 250, 0, "Dorland", None),
    (2020, 0, 250, "Arland", None),
    (2021, 1000, 1000, "Arland", "010121: Horses, live"),
    (2021, 2000, 0, None, "030110"),
    (2021, 5000, 0, None, "030110"),
    (2021, 0, 7000, "Borland, Rep. of", "030110"),
    (2021, 0, 0, "Côte Verte", "730411: Steel pipe"),
    (2021, 0, 0, "Dorland", "730411: Steel pipe"),
]


@pytest.fixture(scope="module")
def fixture_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    for name, text in FILES.items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def _normalised(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def test_country_summary(spark, fixture_folder):
    flows = raw_to_flows(read_raw_flows(spark, fixture_folder))
    result = trade_summary_per_country(flows, read_countries(spark, fixture_folder))
    assert result.columns == ["year", "total_exported_value", "total_imported_value", "trade_deficit", "country"]
    assert [f.dataType.simpleString() for f in result.schema.fields] == ["int", "double", "double", "double", "string"]
    expected = [(y, float(e), float(i), float(d), c) for y, e, i, d, c in COUNTRY_SUMMARY]
    assert _normalised(result.collect()) == _normalised(expected)


def test_product_summary(spark, fixture_folder):
    flows = raw_to_flows(read_raw_flows(spark, fixture_folder))
    result = trade_by_hs_code(
        flows, read_countries(spark, fixture_folder), read_products(spark, fixture_folder)
    )
    assert result.columns == ["year", "total_exported_value", "total_imported_value", "country", "HS_code"]
    expected = [(y, float(e), float(i), c, h) for y, e, i, c, h in PRODUCT_SUMMARY]
    assert _normalised(result.collect()) == _normalised(expected)


def test_world_exports_equal_world_imports(spark, fixture_folder):
    flows = raw_to_flows(read_raw_flows(spark, fixture_folder))
    totals = trade_summary_per_country(flows, read_countries(spark, fixture_folder))
    got = totals.groupBy("year").sum("total_exported_value", "total_imported_value").collect()
    for row in got:
        assert math.isclose(row[1], row[2])


def test_csv_ingest_round_trip(spark, fixture_folder, tmp_path):
    from tradelens.plans.pipeline import ingest_csv_flows, revision_flows

    stored = ingest_csv_flows(spark, fixture_folder, str(tmp_path))
    again = revision_flows(spark, str(tmp_path))
    raw = raw_to_flows(read_raw_flows(spark, fixture_folder))
    assert stored.columns == ["exporter", "importer", "product", "value", "quantity", "year"]
    assert _normalised(again.collect()) == _normalised(raw.collect())
    assert _normalised(stored.collect()) == _normalised(raw.collect())
