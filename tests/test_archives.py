"""Landing real ZIP archives: member selection, refusals, and the golden
summaries computed from a landed archive."""

import zipfile

import pytest
from pyspark.sql import functions as F

from test_golden import COUNTRY_SUMMARY, FILES, _normalised
from tradelens.plans.summaries import trade_summary_per_country
from tradelens.sources.archives import archive_csv_members, find_archive, land_zip
from tradelens.sources.landing import lookup_records, parse_flow_lines
from tradelens.sources.releases import RunError


def _zip(path, extra=True):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in FILES.items():
            zf.writestr(name, text)
        if extra:
            zf.writestr("notes.txt", "not data\n")
            zf.writestr("sub/x.csv", "t,i,j,k,v,q\n2020,1,2,3,4,5\n")


def test_only_top_level_csv_members_land(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    _zip(folder / "BACI_HS17_V202501.zip")
    lines = land_zip(spark, str(folder), str(tmp_path / "landed"))
    members = sorted(r["member"] for r in lines.select("member").distinct().collect())
    assert members == sorted(FILES)
    assert lines.count() == sum(len(t.splitlines()) for t in FILES.values())


def test_landed_archive_gives_the_golden_summary(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    _zip(folder / "release.zip")
    lines = land_zip(spark, str(folder), str(tmp_path / "landed"))
    flows = parse_flow_lines(lines.where(F.col("member").startswith("BACI")))
    countries = lookup_records(lines.where(F.col("member").startswith("country_codes_")), ["country_code", "country_name"])
    expected = [(y, float(e), float(i), float(d), c) for y, e, i, d, c in COUNTRY_SUMMARY]
    assert _normalised(trade_summary_per_country(flows, countries).collect()) == _normalised(expected)


def test_refusals(tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    with pytest.raises(RunError):
        find_archive(str(empty))
    two = tmp_path / "two"
    two.mkdir()
    _zip(two / "a.zip")
    _zip(two / "b.zip")
    with pytest.raises(RunError):
        find_archive(str(two))
    whole = tmp_path / "whole.zip"
    _zip(whole)
    cut = tmp_path / "cut.zip"
    cut.write_bytes(whole.read_bytes()[:-40])
    with pytest.raises(RunError):
        archive_csv_members(str(cut))


def test_refresh_from_a_zip_folder_publishes_both_golden_tables(spark, tmp_path):
    from test_golden import PRODUCT_SUMMARY
    from tradelens.plans.pipeline import refresh_from_zip_folder, revision_flows

    folder = tmp_path / "raw"
    folder.mkdir()
    _zip(folder / "BACI_HS17_V202501.zip")
    store = str(tmp_path / "store")
    returned = refresh_from_zip_folder(spark, str(folder), store, "HS17", "golden_country", "golden_product")
    countries = [(y, float(e), float(i), float(d), c) for y, e, i, d, c in COUNTRY_SUMMARY]
    products = [(y, float(e), float(i), c, h) for y, e, i, c, h in PRODUCT_SUMMARY]
    assert _normalised(returned.collect()) == _normalised(countries)
    assert _normalised(spark.table("golden_country").collect()) == _normalised(countries)
    assert _normalised(spark.table("golden_product").collect()) == _normalised(products)
    assert revision_flows(spark, store, "HS17").count() == 9


def test_refresh_refuses_a_bad_revision_before_reading(spark, tmp_path):
    from tradelens.plans.pipeline import refresh_from_zip_folder

    with pytest.raises(RunError):
        refresh_from_zip_folder(spark, str(tmp_path / "nowhere"), str(tmp_path), "hs17")
