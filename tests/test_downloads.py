"""The yearly run from a table of downloaded files. All archives here are made up
for the tests, apart from those in the given tables."""

import io
import zipfile

import pytest
from tradelens import jobs
from tradelens.plans.pipeline import refresh_from_downloads, revision_flows
from tradelens.sources.archives import numbered_lines
from tradelens.sources.downloads import unpack_archive
from tradelens.sources.releases import RunError

FILES_SCHEMA = "path string, content binary"
FLOWS = "t,i,j,k,v,q\n2020,1,2,010121,3.5,\n2020,2,1,010121,1,7\n"


def zipped(members, compression=zipfile.ZIP_DEFLATED):
    with io.BytesIO() as target:
        with zipfile.ZipFile(target, "w", compression) as archive:
            for name, text in members.items():
                archive.writestr(name, text)
        return target.getvalue()


RELEASE = {
    "BACI_HS17_Y2020_V202501.csv": FLOWS,
    "country_codes_V202501.csv": "country_code,country_name\r\n1,One\r\n2,Two\r\n",
    "product_codes_HS17_V202501.csv": "code,description\r\n010121,Horses\r\n",
    "sub/BACI_HS17_Y2020_V202501.csv": FLOWS,
    "Readme.txt": "not data",
}


def files(spark, rows):
    return spark.createDataFrame([(path, bytearray(content)) for path, content in rows.items()], FILES_SCHEMA)


@pytest.mark.parametrize("compression", [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED])
def test_members_become_numbered_lines(spark, tmp_path, compression):
    text = 'first,"ü"\r\n\na lone \r stays\nlast without an end'
    table = files(spark, {"d/HS17/a.zip": zipped({"a.csv": text, "empty.csv": "", "b/a.csv": text}, compression)})
    lines = unpack_archive(table, "d/HS17/a.zip", str(tmp_path / "landed"))
    found = [(row.member, row.line_no, row.line) for row in lines.orderBy("line_no").collect()]
    texts = ['first,"ü"', "", "a lone \r stays", "last without an end"]
    assert found == [("a.csv", number, line) for number, line in enumerate(texts, 1)]


def test_lines_do_not_depend_on_how_a_text_is_cut():
    text = "a\r\nbü\n\nc\rd\n".encode()
    for size in range(1, len(text) + 1):
        batches = list(numbered_lines(text[i : i + size] for i in range(0, len(text), size)))
        assert batches == [([1, 2, 3, 4], ["a", "bü", "", "c\rd"])]


def test_run_publishes_only_what_the_folder_holds(spark, tmp_path):
    other = zipped(RELEASE | {"BACI_HS17_Y2021_V202401.csv": FLOWS.replace("2020", "2021")})
    rows = {
        "downloads/HS17/BACI_HS17_V202501.zip": zipped(RELEASE),
        "downloads/HS17/older/BACI_HS17_V202401.zip": other,
        "downloads/HS17x/BACI.zip": other,
        "downloads/HS17/BACI.ZIP": other,
        "downloads/HS17/notes.txt": b"",
    }
    store = str(tmp_path)
    run = refresh_from_downloads(spark, files(spark, rows), "downloads/HS17/", store, "from_zip", "from_zip_products")
    expected = [(2020, 1000.0, 3500.0, -2500.0, "Two"), (2020, 3500.0, 1000.0, 2500.0, "One")]
    assert sorted(map(tuple, run.collect())) == sorted(map(tuple, spark.table("from_zip").collect())) == expected
    products = sorted(map(tuple, spark.table("from_zip_products").collect()))
    assert products == [(2020, 1000.0, 3500.0, "Two", "010121: Horses"), (2020, 3500.0, 1000.0, "One", "010121: Horses")]
    assert revision_flows(spark, store, "HS17").count() == 2


def test_refused_archives_leave_published_tables_alone(spark, tmp_path):
    whole = zipped(RELEASE)
    middle = whole.find(b"BACI") + 60
    damaged = whole[:middle] + bytes([whole[middle] ^ 255]) + whole[middle + 1 :]
    spark.range(3).write.mode("overwrite").saveAsTable("refused_run")
    refused = {
        "none": {},
        "two": {"a.zip": whole, "b.zip": whole},
        "cut": {"a.zip": whole[: len(whole) // 2]},
        "damaged": {"a.zip": damaged},
        "no CSV": {"a.zip": zipped({"Readme.txt": "x", "sub/a.csv": FLOWS})},
        "not a ZIP": {"a.zip": b"text"},
    }
    for name, rows in refused.items():
        table = files(spark, {f"d/HS17/{file}": content for file, content in rows.items()})
        with pytest.raises(RunError):
            refresh_from_downloads(spark, table, "d/HS17", str(tmp_path / name), "refused_run", "refused_products")
        assert spark.table("refused_run").count() == 3, name
    with pytest.raises(RunError):
        refresh_from_downloads(spark, files(spark, {"d/hs17/a.zip": whole}), "d/hs17", str(tmp_path))


def test_other_given_folders_are_refused(spark, data_dir):
    for folder in ("downloads/HS12", "downloads/HS22", "downloads/HS92", "downloads"):
        with pytest.raises(RunError):
            jobs.refresh_from_zip_folder(spark, f"{data_dir}/sf0.001", folder)
