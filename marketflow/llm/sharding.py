"""Shards of near equal size that can be rebalanced, through a fixed number of virtual slots.

A record's key hashes to one of thousands of slots, and that never changes.  Which shard holds a
slot is written in a small map, of which every edit is stored as a new version.  Rebalancing and
added shards edit the map and move whole slots, as few as needed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.llm.common import saved, table
from marketflow.session import child_names, fresh_dir

SLOTS = 4096
MAP_SCHEMA = "virtual_slot int, bytes long, shard int"


def slot_of(key: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record's key; null is a key like any other."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")


def edit_map(sizes: Mapping[int, int], shards: int, held: Mapping[int, int] | None = None) -> dict[int, int]:
    """The shard of every slot in ``sizes`` (bytes by slot), changed from ``held`` by moving few slots.

    Slots without a shard, or on one that no longer exists, go to the emptiest shard, largest first.
    Then the fullest shard gives slots to the emptiest one for as long as that brings their sizes
    nearer; each time the slot that comes closest to levelling them.  So an added shard only
    receives slots.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    placed = {slot: shard for slot, shard in (held or {}).items() if slot in sizes and shard < shards}
    load = [0] * shards
    for slot, shard in placed.items():
        load[shard] += sizes[slot]
    for slot in sorted(sizes.keys() - placed.keys(), key=lambda slot: (-sizes[slot], slot)):
        placed[slot] = load.index(min(load))
        load[placed[slot]] += sizes[slot]
    while True:
        full, empty = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[empty]
        fits = [slot for slot, shard in placed.items() if shard == full and 0 < sizes[slot] < gap]
        # A gap of less than a hundredth of a shard is not worth a move.
        if not fits or gap * 100 * shards < sum(load):
            return placed
        slot = min(fits, key=lambda slot: (abs(2 * sizes[slot] - gap), slot))
        placed[slot] = empty
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]


def versions(spark: SparkSession, path: str) -> list[int]:
    """Versions of the map that are stored whole, oldest first."""
    names = (name.removeprefix("version=") for name in child_names(spark, path) if name.startswith("version="))
    return sorted(int(name) for name in names if "_SUCCESS" in child_names(spark, f"{path}/version={name}"))


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """(virtual_slot, bytes, shard) of a version of the map, the newest by default."""
    version = versions(spark, path)[-1] if version is None else version
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def rebalance(records: DataFrame, size: str, path: str, shards: int) -> int:
    """Edit the newest map at ``path`` to suit the bytes that ``records`` (virtual_slot, ``size``) have now.

    Returns the number of the version written.  Only the sum of each slot comes to the driver.  One
    writer at a time is assumed.
    """
    spark = records.sparkSession
    found = records.groupBy("virtual_slot").agg(F.sum(size).alias("bytes")).collect()
    sizes = {row["virtual_slot"]: row["bytes"] for row in found}
    old = versions(spark, path)
    held = {row["virtual_slot"]: row["shard"] for row in read_map(spark, path, old[-1]).collect()} if old else {}
    placed = edit_map(sizes, shards, held)
    version = old[-1] + 1 if old else 1
    rows = [(slot, sizes[slot], placed[slot]) for slot in sorted(placed)]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/version={version}")
    return version


def in_shards(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` with the ``shard`` of their ``virtual_slot``; the map is as small as the number of slots."""
    return records.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot")


def with_places(records: DataFrame, row: str, place: str) -> DataFrame:
    """Number each shard's records from 0 without a gap, in the order of ``row``.

    ``row`` comes from ``monotonically_increasing_id``, stored with the records.  Its upper bits name
    the part of the input, so records are counted in groups no larger than such a part, whatever
    the keys.
    """
    part = ["shard", "_part"]
    parts = records.withColumn("_part", F.shiftright(row, 33))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy(*part).agg(F.count(F.lit(1)).alias("_n")).select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*part).orderBy(row)) - 1
    return parts.withColumn("_within", within).join(starts, part).withColumn(place, F.col("_start") + F.col("_within")).drop("_part", "_within", "_start")


def write_shards(docs: DataFrame, key: str, slot_map: DataFrame, path: str, slots: int = SLOTS) -> None:
    """Write whole records into one folder a shard, several files each."""
    placed = in_shards(docs.withColumn("virtual_slot", slot_of(key, slots)), slot_map)
    placed.drop("virtual_slot").hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents in shards of near equal bytes, with their place in the shard.

    Rows that repeat an id share its virtual slot, so that a document can be found by its id.  Null
    texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = saved(table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of("doc_id").alias("virtual_slot"), F.monotonically_increasing_id().alias("row"),
    ), "records")
    path = fresh_dir(spark, "slot_map")
    version = rebalance(docs, "size", path, shards)
    placed = with_places(in_shards(docs, read_map(spark, path, version)), "row", "slot")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot", F.lit(version).alias("map_version"),
    )
