"""Near-duplicate documents by SimHash fingerprints and tables of distances to pivots.

Exact copies share a fingerprint, so only distinct fingerprints are compared.  Two of them that
differ in at most ``distance`` of 64 bits agree in two or more of ``distance + 2`` bit blocks, and
their distances to any pivot differ by at most ``distance``.  Fingerprints meet where two blocks and
the distance to the first pivot (within ``distance``) agree; there the table of distances to all
pivots discards pairs by their largest difference, and the bits of the rest are compared.  Crowded meeting
points are split by further blocks, so no task ever holds a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketflow.llm.common import map_text, saved, table
from marketflow.llm.components import connected_components

SEED = 42
#: Reference fingerprints; any fixed random ones serve.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 24, dtype=np.uint64)
STEP = 1 << 16
#: Distinct fingerprints that are compared in one group at most.
GROUP = 4096
BYTE_BITS = np.arange(8, dtype=np.uint64)
LOW_BITS = np.uint64(0x0101010101010101)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes set each of the 64 bits."""
    lanes = (hashes[:, None] >> BYTE_BITS) & LOW_BITS
    # 255 ones fit into each byte of a lane.
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, 8, 8).sum(0, dtype=np.int64).T.reshape(64)


def fingerprint(text: bytes, width: int) -> int:
    """Bits set in over half of the hashes of the text's shingles of ``width`` words; 0 without words.

    Words are divided by ASCII white space, A-Z are lowered; fewer words form one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < width:
        return xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False))
    hashes, counts, n = map(partial(xxh64_intdigest, seed=SEED), shingles), np.zeros(64, np.int64), len(words) - width + 1
    for start in range(0, n, STEP):
        counts += bit_counts(np.fromiter(islice(hashes, STEP), np.uint64, min(STEP, n - start)))
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, text: str, keep: list[str], width: int = 3) -> DataFrame:
    """Append ``bits``, the fingerprint as a signed 64-bit number; a null text counts as empty."""

    def results(texts: pa.Array) -> list[pa.Array]:
        prints = (fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", width) for x in texts)
        return [pa.array(np.fromiter(prints, np.uint64, len(texts)).view(np.int64))]

    return map_text(docs, text, keep, "bits long", results)


def finer_masks(mask: int, distance: int) -> list[int]:
    """``mask`` with two of ``distance + 2`` blocks of its unset bits added, for every two blocks."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    n = distance + 2
    blocks = [sum(free[len(free) * i // n : len(free) * (i + 1) // n]) for i in range(n)]
    return [mask | x | y for x, y in combinations(blocks, 2)]


def _bits(mask: int) -> Column:
    return F.lit(mask - (mask >> 63 << 64)).cast("long")


def _meet(prints: DataFrame, masks: Column, away: Column) -> DataFrame:
    """(bits, mask, away, key): fingerprints meet where they agree in a mask's bits and in ``away``."""
    met = prints.select("bits", away.alias("away"), F.explode(masks).alias("mask"))
    return met.withColumn("key", F.xxhash64("mask", F.col("bits").bitwiseAND(F.col("mask")), "away"))


def group_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints connected within ``distance``, one for each but the smallest of a part."""
    prints = np.sort(prints)
    away = np.bitwise_count(prints[:, None] ^ PIVOTS)
    order = np.argsort(away[:, 1], kind="stable")
    prints, away = prints[order], away[order].astype(np.int8)
    starts = np.searchsorted(away[:, 1], np.arange(66 + distance))
    left, right = [], []
    for i in range(len(prints)):
        # By the second pivot's distances only a band of followers is left.
        to = starts[away[i, 1] + distance + 1]
        near = i + 1 + np.flatnonzero(np.abs(away[i + 1 : to] - away[i]).max(1, initial=0) <= distance)
        near = near[np.bitwise_count(prints[near] ^ prints[i]) <= distance]
        left.append(np.full(len(near), i))
        right.append(near)
    a, b = np.concatenate(left), np.concatenate(right)
    part = np.arange(len(prints))
    while (part[a] != part[b]).any():
        low = np.minimum(part[a], part[b])
        np.minimum.at(part, part[a], low)
        np.minimum.at(part, part[b], low)
        part = part[part]
    moved = part != np.arange(len(part))
    return prints[moved], prints[part[moved]]


def fingerprint_links(prints: DataFrame, distance: int, most: int = GROUP) -> DataFrame:
    """Links (a, b) that connect all distinct ``bits`` within ``distance`` of each other.

    Where more than ``most`` fingerprints meet, they meet again under finer masks: those within
    ``distance`` also agree in two blocks of the bits that the mask left open.  Each round leaves
    fewer open bits, and so fewer distinct fingerprints that can meet, until no group is too large.  (``most`` must
    be at least ``2 ** distance``.)
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column(0):
                a, b = group_links(group.values.to_numpy().view(np.uint64), distance)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], names=["a", "b"])

    def links(met: DataFrame) -> DataFrame:
        groups = met.groupBy("key").agg(F.collect_list("bits").alias("prints")).where("size(prints) > 1")
        return groups.select("prints").mapInArrow(compare, "a long, b long")

    masks = finer_masks(0, distance)
    from_pivot = F.bit_count(F.col("bits").bitwiseXOR(_bits(int(PIVOTS[0]))))
    near = prints.select("bits", F.explode(F.array(*[from_pivot + d for d in range(distance + 1)])).alias("away"))
    met = _meet(near, F.array(*map(_bits, masks)), F.col("away"))
    found = []
    while True:
        crowded = saved(met.groupBy("key").count().where(F.col("count") > most).select("key"), "crowded")
        if crowded.isEmpty():
            return reduce(DataFrame.union, [*found, links(met)])
        found.append(links(met.join(crowded, "key", "left_anti")))
        finer = {m: finer_masks(m, distance) for m in masks}
        masks = sorted({part for parts in finer.values() for part in parts})
        split = F.create_map(*[x for m, parts in finer.items() for x in (_bits(m), F.array(*map(_bits, parts)))])
        again = _meet(met.join(crowded, "key", "left_semi"), split[F.col("mask")], F.col("away"))
        # Several masks may lead to the same finer one.
        met = saved(again.distinct(), "finer")


def near_duplicates(prints: DataFrame, key: str, distance: int = 2) -> DataFrame:
    """Append ``component_id`` to rows with a key and ``bits``: the smallest key reachable over links.

    ``prints`` is read several times and should be a stored table.  Equal fingerprints, those of
    empty texts included, are linked.
    """
    distinct = prints.groupBy("bits").agg(F.min(key).alias("first"))
    roots = connected_components(fingerprint_links(distinct.select("bits"), distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("bits", "component_id"), "bits")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint of three-word shingles and its group of near copies (2 bits)."""
    prints = saved(add_fingerprints(table(spark, folder, "documents"), "text", ["doc_id"]), "fingerprints")
    found = near_duplicates(prints, "doc_id")
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
