"""Corpus jobs over a folder of tables: `job(spark, root)` returns one row per
document, page or match, with digests in place of the long results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import (
    byte_bpe,
    chat_format,
    decontamination,
    near_duplicates,
    personal_data,
    repeated_passages,
    sharding,
    spelling_variants,
    token_alignment,
    token_counts,
    toxicity,
    vector_search,
    warc,
)
from tradelens.llm.storage import new_folder, stored

CONTEXT_TOKENS = 1024
SHARDS = 40
NEIGHBOURS = 5


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document takes, and whether it exceeds a model's
    context of 1024 tokens."""
    counts = token_counts.count_tokens(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's token ids and the bytes they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    encoded = byte_bpe.encode(_table(spark, root, "documents"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "ids"
    )
    decoded = byte_bpe.decode(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def contamination(docs: DataFrame, benchmark: DataFrame, key: str) -> DataFrame:
    """What `find_benchmark_text` finds, and whether a document is contaminated:
    at least a twentieth of its words repeat benchmark items."""
    found = decontamination.find_benchmark_text(docs, benchmark, key=key)
    repeats = (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    return found.withColumn("contaminated", repeats)


def find_contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    return contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"), "doc_id").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return sharding.assign_shards(_table(spark, root, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives in the shared folder and read back."""
    folder = new_folder(spark, "warc")
    warc.write_archives(_table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"
    )


def _held_out(key: str) -> Column:
    """Every fifth document, by checksum, is kept from training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame, record: Column) -> DataFrame:
    """(record, score) for each document, from a model that has not seen the
    labels of the held-out fifth. `record` is what the result is to carry."""
    model = toxicity.fit(docs, labels.filter(~_held_out("doc_id")))
    return toxicity.score(docs.select(record.alias("record"), "text"), model, key="record")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, and whether it is held out."""
    docs = _table(spark, root, "documents")
    return toxicity_scores(docs, _table(spark, root, "labels"), F.col("doc_id")).select(
        F.col("record").alias("doc_id"),
        _held_out("record").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def group_near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates.group_near_duplicates(_table(spark, root, "documents"), words=3, percent=85)


def remove_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the passages of 20 words and more that occur
    earlier in the corpus."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def find_personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in each document: how much of each kind, and where."""
    found = personal_data.find_personal_data(_table(spark, root, "documents").select("doc_id", "text"), keep=["doc_id"])
    counts = [personal_data.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "record.doc_id",
        *counts,
        F.sha2(personal_data.describe_spans(F.col("regular")), 256).alias("base_sha256"),
        personal_data.describe_spans(F.col("spans")).alias("spans"),
    )


def find_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 vectors most like each query, by exact inner product in steps of
    1/256. Every fiftieth vector is a query."""

    def steps(x: Column) -> Column:
        x = x.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(256 * x))

    vectors = _table(spark, root, "embeddings").select("vec_id", F.transform("embedding", steps).alias("vector"))
    return vector_search.search(vectors.filter("vec_id % 50 = 0"), vectors, NEIGHBOURS)


def group_spelling_variants(docs: DataFrame) -> DataFrame:
    """Each word of the documents with the common word that it may be a
    misspelling of."""
    return spelling_variants.group_spelling_variants(docs).select(
        "word", "n", "n_near", "form", "form_n", "root"
    )


def align_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual
    its links between them are in the corpus."""
    aligned = token_alignment.align_tokens(
        _table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = token_alignment.score_links(stored(aligned.withColumn("groups", digest), "aligned"))
    return scored.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )


def format_conversations(rows: DataFrame) -> DataFrame:
    """Conversations, given as a row for each turn, in one chat template: what can
    be read back from the result, and how much of it is to be learnt."""
    pieces = chat_format.format_chats(chat_format.gather_messages(rows)).select("conv_id", "pieces")
    written = pieces.select(
        "conv_id",
        chat_format.training_text(F.col("pieces")).alias("formatted"),
        chat_format.learnt_text(F.col("pieces")).alias("learnt"),
    )
    read = written.withColumn("turns", chat_format.read_turns(F.col("formatted")))
    said = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
