import itertools

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tradelens.llm import decontamination

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark, data_dir, tmp_path):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet").dropna()
    item = benchmark.orderBy("item_id").first().text
    insult = (
        documents.join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").filter("toxic = 1"), "doc_id")
        .orderBy("doc_id")
        .first()
        .text
    )
    # Rows made up for the test.
    prose = " ".join(f"harbour {n} gulls" for n in range(40))
    odd = [
        (900_001, prose, "en", "a", 1),
        (900_001, prose, "en", "a", 1),
        (None, prose + " again", None, None, None),
        (900_002, item, "en", "b", 1),
        (900_003, "ask jo.doe@mail.example today", "en", None, 1),
        (900_004, insult, "en", "a", 1),
        (900_005, None, None, None, None),
        (900_006, "", "en", "a", 0),
        (900_007, "long " * 200_000, "en", "a", 1),
    ]
    rows = documents.unionByName(spark.createDataFrame(odd, SCHEMA).to(documents.schema))
    root = str(tmp_path)
    rows.write.parquet(f"{root}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet").write.parquet(f"{root}/{name}.parquet")

    result = corpus_pipeline.run(spark, root)
    kept = {r.doc_id: r for r in result.select("doc_id", "n_tokens", "restored").collect()}
    assert result.filter("doc_id = 900001").count() == 1 and None not in kept
    assert not {900_002, 900_004} & kept.keys()
    assert {900_003, 900_005, 900_006, 900_007} <= kept.keys()
    assert all(r.restored for r in kept.values())
    assert kept[900_005].n_tokens == kept[900_006].n_tokens == 0
    assert len(kept) > 0.5 * documents.count()


def test_empty_tables_pass_through(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.fixture()
def regrouped_files(spark, monkeypatch):
    """Each table written changes how many files the next readers take as one
    partition, as Spark does when executors come and go."""
    write = DataFrameWriter.parquet
    partitions = itertools.cycle(["1", "64"])

    def write_and_regroup(self, *args, **options):
        write(self, *args, **options)
        spark.conf.set("spark.sql.files.minPartitionNum", next(partitions))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_regroup)
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


def _write_documents(spark, folder, texts):
    rows = [(n, text, "en", "a", len(text)) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(6, "doc_id").write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_near_duplicates_are_found_when_files_are_regrouped(spark, tmp_path, regrouped_files):
    texts = [" ".join(f"{name} {n}" for n in range(30)) for name in ("gull", "tern", "gull", "heron", "tern", "crane")]
    docs = _write_documents(spark, tmp_path, texts)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 5]


def test_long_benchmarks_are_found_when_files_are_regrouped(spark, tmp_path, monkeypatch, regrouped_files):
    monkeypatch.setattr(decontamination, "WORDS_PER_PASS", 20)
    items = [" ".join(f"{name} {n}" for n in range(10)) for name in ("gull", "tern", "heron")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _write_documents(spark, tmp_path, [*items, "crane", "stork", "egret"])
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]


def test_masking_keeps_columns_of_any_name(spark):
    # The address is made up for the test.
    docs = spark.createDataFrame(
        [(1, "to a@b.cc", 9, "kept", "r")], "doc_id long, text string, n_chars long, masked string, record string"
    )
    row = corpus_pipeline.mask_personal_data(spark, docs, "").first()
    assert tuple(row) == (1, "to <email>", 10, "kept", "r")
