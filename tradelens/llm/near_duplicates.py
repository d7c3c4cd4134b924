"""Groups of documents that share most of their word shingles.

Every document's shingle set gets a one-permutation MinHash signature: one
hash divides the shingles into bins and the smallest of each bin counts. Empty
bins borrow from others, each in an order of its own (optimal densification).
Documents that agree on a band of the signature meet in a bucket, where stars
take the place of pairs: a bucket's centre is compared with the other members
on their full sets. A few rounds with new centres join nearly all that belongs
together. Where a bucket then still holds members of different groups, similar
ones among them are found by the rarest shingles they share, so a large group
is not compared as a whole with every document that is almost part of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.batches import portions
from tradelens.llm.components import connected_components
from tradelens.llm.storage import release, stored
from tradelens.llm.word_hashes import hash_windows, hash_words, join_hashes

# Sets with a similarity of 0.8 miss each other in all bands once in 20 million
# times, less similar ones more often.
BANDS = 32
BAND_BINS = 4
BINS = BANDS * BAND_BINS
# How often a bucket gets a new centre. More rounds leave less to the search by
# rare shingles; the result is the same.
STAR_ROUNDS = 3

# The order in which each bin looks for another that is not empty.
_LENDERS = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)
_BIN_STARTS = (np.arange(BINS, dtype=np.uint64) << np.uint64(64 - 7)).astype(np.uint64)


def shingle_set(text: str, words: int) -> np.ndarray:
    """The sorted hashes of the distinct runs of `words` words, with A-Z in
    lower case. A shorter text is one shingle; without words there is none."""
    hashes = hash_words(text.encode().lower())
    return np.unique(hash_windows(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the MinHash signature of a non-empty set."""
    first = np.searchsorted(shingles, _BIN_STARTS)
    filled = np.append(first[1:], len(shingles)) > first
    lender = np.where(filled, np.arange(BINS), _LENDERS[np.arange(BINS), filled[_LENDERS].argmax(axis=1)])
    signature = shingles[first[lender]].reshape(BANDS, BAND_BINS)
    hashes = np.arange(BANDS, dtype=np.uint64)
    for place in range(BAND_BINS):
        hashes = join_hashes(hashes, signature[:, place])
    return hashes.view(np.int64)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """(key, n_shingles, same, bands): `same` is a hash of the whole set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = [shingle_set(text, words) for text in batch.column("text").to_pylist()]
            same = [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None for s in sets]
            bands = [band_hashes(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array(same, pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["key", "n_shingles", "same", "bands"],
            )

    schema = T.StructType(
        [
            docs.schema["key"],
            T.StructField("n_shingles", T.LongType()),
            T.StructField("same", T.LongType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )
    return docs.mapInArrow(sign, schema)


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(same, shingles) of the sets in `wanted` (key, same)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = [shingle_set(text, words).tobytes() for text in batch.column("text").to_pylist()]
            same = pa.array([xxhash.xxh3_64_intdigest(s) - 2**63 for s in sets], pa.int64())
            found = pa.RecordBatch.from_arrays([same, pa.array(sets, pa.binary())], ["same", "shingles"])
            # A key that several texts have must not bring in the sets of the others.
            yield found.filter(pc.equal(same, batch.column("same")))

    found = docs.join(wanted, "key").select("text", "same").mapInArrow(collect, "same long, shingles binary")
    return found.dropDuplicates(["same"])


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            similar = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left = np.frombuffer(left.as_buffer(), np.uint64)
                right = np.frombuffer(right.as_buffer(), np.uint64)
                common = len(np.intersect1d(left, right, assume_unique=True))
                similar.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    left = sets.select(F.col("same").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("same").alias("b"), F.col("shingles").alias("right"))
    sizes = F.octet_length("left"), F.octet_length("right")
    # Sets of very different size can't be similar, whatever they share.
    near = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    sides = pairs.join(left, "a").join(right, "b").filter(near).select("a", "b", "left", "right")
    return sides.mapInArrow(compare, "a long, b long")


def _pairs_by_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of `members` (same, component) from different components,
    with all the similar ones among them.

    Put the shingles of all sets in one order, rare ones first. What two sets
    share can't be more than what follows their first common shingle in either,
    so that shingle comes early in the sets of a similar pair.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            packed = batch.column("shingles").to_pylist()
            ends = np.cumsum([0, *(len(s) // 8 for s in packed)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(packed), np.int64))
            columns = [batch.column("same"), batch.column("component"), pa.ListArray.from_arrays(pa.array(ends), values)]
            yield pa.RecordBatch.from_arrays(columns, ["same", "component", "shingles"])

    unpacked = members.join(sets, "same").select("same", "component", "shingles")
    unpacked = unpacked.mapInArrow(unpack, "same long, component long, shingles array<long>")
    shingles = unpacked.select("same", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    use = shingles.groupBy("shingle").agg(
        F.count("*").alias("uses"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    place = F.row_number().over(Window.partitionBy("same").orderBy("uses", "shingle"))
    early = (
        shingles.join(use, "shingle")
        .withColumn("rest", F.col("size") - place + 1)
        .filter((100 * F.col("rest") >= percent * F.col("size")) & (F.col("low") < F.col("high")))
    )
    early = stored(early.select("shingle", "same", "component", "size", "rest", "low"), "rare-shingles")
    # One of two components is not the lowest that uses the shingle.
    x, y = early.filter("component != low").alias("x"), early.alias("y")
    enough = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.size") + F.col("y.size"))
    shared = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & enough
    pairs = x.join(y, shared).select(F.greatest("x.same", "y.same").alias("a"), F.least("x.same", "y.same").alias("b"))
    return pairs.distinct()


def _with_component(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """A set without links is a component of its own."""
    return sets.join(groups, "same", "left").withColumn("component", F.coalesce("component", "same"))


def group_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_shingles, component_id, kept) for each row of `docs`.

    Two documents are linked if their sets of `words`-word shingles share at
    least `percent` of all the shingles in either. `component_id` is the
    smallest key that links lead to, and `kept` marks the document with that
    key. Null texts and texts without words have no shingles and no links; a
    row without a key is linked with nothing, has no component and is kept.
    Rows that repeat a key and text share their result. Other columns are left
    out.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    signed = stored(_signatures(source, words), "signatures")
    different = (
        signed.filter("key is not null and same is not null")
        .groupBy("same")
        .agg(F.min("key").alias("key"), F.first("bands").alias("bands"))
    )
    members = different.select("same", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("same").alias("low"), F.max("same").alias("high")).filter("low < high")
    members = stored(members.join(shared.select("bucket"), "bucket"), "bucket-members")
    wanted = members.select("same").distinct().join(different.select("same", "key"), "same")
    sets = stored(_full_sets(source, wanted, words), "shingle-sets")

    def join_similar(groups: DataFrame | None, pairs: DataFrame) -> DataFrame:
        """`groups` (same, component) after adding the links among `pairs`."""
        pairs = stored(pairs, "candidate-pairs")
        links = stored(_links(pairs, sets, percent), "near-links")
        known = links if groups is None else links.unionByName(groups.toDF("a", "b"))
        groups = connected_components(known).withColumnRenamed("node", "same")
        release(pairs)
        release(links)
        return groups

    groups = None
    unsettled = members.withColumn("component", F.col("same"))
    for turn in range(STAR_ROUNDS):
        # The lowest component is most likely the largest, which leaves few to compare.
        centre = F.min(F.struct("component", F.xxhash64("same", F.lit(turn)).alias("order"), "same"))
        stars = unsettled.join(unsettled.groupBy("bucket").agg(centre.alias("centre")), "bucket")
        stars = stars.filter(F.col("same") != F.col("centre.same"))
        pairs = stars.filter(F.col("component") != F.col("centre.component")).select(
            F.greatest("same", "centre.same").alias("a"), F.least("same", "centre.same").alias("b")
        )
        groups = join_similar(groups, pairs.distinct())
        waiting = _with_component(stars.select("bucket", "same"), groups)
        mixed = waiting.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        unsettled = stored(waiting.join(mixed.filter("low < high").select("bucket"), "bucket"), "unsettled-buckets")
    rest = unsettled.select("same", "component").distinct()
    groups = join_similar(groups, _pairs_by_rare_shingles(rest, sets, percent))

    result = _with_component(signed.drop("bands"), groups)
    smallest = result.filter("component is not null").groupBy("component").agg(F.min("key").alias("smallest"))
    component = F.when(F.col("same").isNotNull() & F.col("key").isNotNull(), F.col("smallest")).otherwise(F.col("key"))
    kept = component.eqNullSafe(F.col("key"))
    return result.join(smallest, "component", "left").select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"), kept.alias("kept")
    )
