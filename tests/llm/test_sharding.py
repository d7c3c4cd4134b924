import zlib
from collections import defaultdict

from tradelens.llm.sharding import assign_shards, write_shards


def shards_of(assigned):
    held = defaultdict(list)
    for row in assigned:
        held[row.shard].append(row)
    return held


def test_shards_are_even_although_one_text_fills_a_third(spark):
    texts = ["same text " * 5] * 2000 + [f"{i} " * (i % 97) for i in range(4000)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = assign_shards(docs, 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        content = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(content) + 16, zlib.crc32(content))
    held = shards_of(rows)
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    assert set(held) == set(range(7))
    for shard in held.values():
        assert abs(sum(r.size for r in shard) - total / 7) <= largest
        assert sorted(r.slot for r in shard) == list(range(len(shard)))


def test_repeated_rows_null_keys_few_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    rows = assign_shards(docs, 3).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(0, 0), (1, 0), (2, 0)]
    assert assign_shards(docs.limit(0), 3).count() == 0


def test_written_shards_hold_every_document(spark, scratch_dir):
    docs = spark.createDataFrame([(i, "x" * i) for i in range(50)], "doc_id long, text string")
    write_shards(docs, assign_shards(docs, 4), f"{scratch_dir}/shards", rows_per_file=5)
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert sorted((r.doc_id, r.text) for r in back.collect()) == [(i, "x" * i) for i in range(50)]
