"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it left and returns those it
keeps, with the columns of the documents table; the last returns token ids.
Stages tell rows apart by their place in the table, so missing or repeated
document ids do no harm. Null texts count as empty, and are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import byte_bpe, jobs, near_duplicates, personal_data
from tradelens.llm.storage import stored


def _record(docs: DataFrame) -> Column:
    return F.struct(*[docs[name] for name in docs.columns])


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """(row, record) with a number for each row. They are written down, as Spark
    may split the files differently, and so number them anew, at each reading."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), _record(docs).alias("record")), name)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents that more likely than not are toxic."""
    scores = jobs.toxicity_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), _record(docs))
    return scores.filter("score < 0.5").select("record.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    rows = _numbered(docs, "near-duplicates-rows")
    # A document without an id only stands for its group if no other can.
    place = F.struct(F.col("record.doc_id").isNull().alias("nameless"), "record.doc_id", "row")
    groups = near_duplicates.group_near_duplicates(rows.select(place.alias("place"), "record.text"), key="place")
    return rows.join(groups.filter("kept").select("place.row"), "row").select("record.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = _numbered(docs, "contamination-rows")
    place = F.struct("row", "record").alias("place")
    found = jobs.contamination(rows.select(place, "record.text"), benchmark, "place")
    return found.filter(~F.col("contaminated")).select("place.record.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts placeholders such as <email> where texts hold personal data."""
    found = personal_data.find_personal_data(docs)
    text = F.when(F.size("spans") > 0, personal_data.mask(F.col("record.text"), F.col("spans")))
    masked = found.select("record", F.coalesce(text, "record.text").alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast(docs.schema["n_chars"].dataType)}
    return masked.select(*[changed.get(name, F.col("record")[name]).alias(name) for name in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids, restored): each document's token
    ids, and whether they decode to its text."""
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    record = F.struct("doc_id", "lang", "source", digest.alias("digest"))
    encoded = byte_bpe.encode(docs.select(record.alias("record"), "text"), ranks, key="record")
    decoded = byte_bpe.decode(encoded.withColumn("tokens", F.col("ids")), ranks, "tokens")
    return decoded.select(
        "record.doc_id",
        "record.lang",
        "record.source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.sha2("decoded", 256) == F.col("record.digest")).alias("restored"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in `sf_dir`, each written as Parquet
    in the shared folder before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
