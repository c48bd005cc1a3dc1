"""Virtual slots: near equal shards, few moves, gapless places."""

import random

import pytest
from pyspark.sql import functions as F

from marketflow.llm import sharding


def loads(sizes, placed, shards):
    out = [0] * shards
    for slot, shard in placed.items():
        out[shard] += sizes[slot]
    return out


def test_map_is_level_and_edits_move_little():
    random.seed(1)
    sizes = {slot: random.choice([3, 40, 900, 5000]) for slot in range(4096)}
    first = sharding.edit_map(sizes, 8)
    assert max(loads(sizes, first, 8)) - min(loads(sizes, first, 8)) <= 40
    assert sharding.edit_map(sizes, 8, first) == first
    # A ninth shard takes slots from the others, about a ninth of all bytes.
    grown = sharding.edit_map(sizes, 9, first)
    moved = {slot for slot in sizes if grown[slot] != first[slot]}
    assert {grown[slot] for slot in moved} == {8}
    assert sum(sizes[slot] for slot in moved) <= 1.02 * sum(sizes.values()) / 9
    level = loads(sizes, grown, 9)
    assert max(level) - min(level) < 0.01 * sum(level) / 9
    # Without the last shard only its slots move.
    back = sharding.edit_map(sizes, 8, grown)
    assert all(back[slot] == grown[slot] for slot in sizes if grown[slot] < 8)
    assert sharding.edit_map({}, 3) == {} and sharding.edit_map({5: 7}, 3) == {5: 0}
    with pytest.raises(ValueError):
        sharding.edit_map(sizes, 0)


def test_versions_of_the_stored_map(spark, tmp_path):
    records = spark.range(50000).select("id", sharding.slot_of("id", 2048).alias("virtual_slot"), (F.col("id") % 97 + 1).alias("bytes"))
    path = str(tmp_path / "map")
    assert [sharding.rebalance(records, "bytes", path, n) for n in (4, 4, 5)] == [1, 2, 3]
    assert sharding.versions(spark, path) == [1, 2, 3]
    one, two, three = (sorted(sharding.read_map(spark, path, n).collect()) for n in (1, 2, None))
    assert one == two and {c.shard for a, c in zip(one, three, strict=True) if a != c} == {4}
    # A version whose writing stopped is not read.
    (tmp_path / "map" / "version=4").mkdir()
    assert sharding.versions(spark, path) == [1, 2, 3]


def test_documents_in_shards(spark, tmp_path):
    texts = [None, "", "é" * 3, "same", "same"] + ["word " * (i % 50) for i in range(700)]
    rows = [(i if i % 9 else 9, text, 5) for i, text in enumerate(texts)] + [(None, "x", 5)] * 3
    spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = sharding.document_shards(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    assert sorted(r["size"] for r in found) == sorted(len((text or "").encode()) + 1 for _, text, _ in rows)
    for shard in range(8):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    # Rows that repeat an id stay together.
    assert all(len({r.shard for r in found if r.doc_id == doc}) == 1 for doc in {r.doc_id for r in found})


def test_empty_table_and_written_shards(spark, tmp_path):
    docs = spark.createDataFrame([(i, "x" * i) for i in range(40)], "doc_id long, text string")
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert sharding.document_shards(spark, str(tmp_path)).count() == 0
    records = docs.select(sharding.slot_of("doc_id").alias("virtual_slot"), F.length("text").alias("bytes"))
    sharding.rebalance(records, "bytes", str(tmp_path / "map"), 3)
    sharding.write_shards(docs, "doc_id", sharding.read_map(spark, str(tmp_path / "map")), str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(written.select("doc_id", "text").collect()) == sorted(docs.collect()) and written.select("shard").distinct().count() == 3
