"""Best-fit packing of documents into training sequences under conflicts.

A sequence holds at most one document of a source and one of a cluster of duplicates, so no
batch row repeats itself or leans on one source.  Documents are dealt by a hash of their key and
text into groups of bounded size, and each group is packed on its own.

Duplicates include near copies.  Texts get marks from the least hashes of their shingles (MinHash);
those that share a mark, directly or over others, are one cluster.  Of two texts with four fifths of
their shingles in common, about 3 in 100,000 pairs share no mark.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from marketflow.llm.common import map_text, saved, table

#: Documents packed together; about as many rows are in one task's memory.
GROUP = 10_000
#: Words in a shingle.
WIDTH = 5
#: A mark stands for the least values of four hash functions.
MARKS, LEAST = 20, 4
_random = np.random.default_rng(20)
HASHES = _random.integers(0, 1 << 32, MARKS * LEAST, dtype=np.uint32) | np.uint32(1)
PLACES = _random.integers(0, 1 << 63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
JOINS = _random.integers(0, 1 << 63, (MARKS, LEAST), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Bins:
    """Open bins ordered by the room left in them, each with bitmaps of its sources and clusters."""

    def __init__(self) -> None:
        self.rooms = 0
        self.at: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        self.count = 0

    def put(self, size: int, source: int, cluster: int, capacity: int) -> tuple[int, int]:
        """Place an item in the tightest compatible bin, or a new one; returns the bin and the offset in it.

        The search goes from the smallest sufficient room to its successors until a bin has
        neither the item's source bit nor its cluster bit.
        """
        rooms = self.rooms >> size << size
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            by_sources = self.at[room]
            for sources, bins in by_sources.items():
                if not sources & source:
                    for i in range(len(bins) - 1, -1, -1):
                        number, clusters = bins[i]
                        if not clusters & cluster:
                            bins[i] = bins[-1]
                            bins.pop()
                            if not bins:
                                del by_sources[sources]
                            if not by_sources:
                                self.rooms ^= 1 << room
                            self._open(room - size, sources | source, number, clusters | cluster)
                            return number, capacity - room
            rooms &= rooms - 1
        self.count += 1
        self._open(capacity - size, source, self.count - 1, cluster)
        return self.count - 1, 0

    def _open(self, room: int, sources: int, number: int, clusters: int) -> None:
        if room:
            self.at[room][sources].append((number, clusters))
            self.rooms |= 1 << room


def pack_group(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(item, piece start, piece size, bin, offset) for every piece, longest pieces first.

    An item longer than a bin is cut into full bins and a rest.  Items of size 0 get no piece.
    """
    bit_of_source = {x: 1 << i for i, x in enumerate(dict.fromkeys(sources))}
    seen: dict = {}
    for x in clusters:
        seen[x] = seen.get(x, 0) + 1
    # Only a cluster with several members here can cause a conflict.
    bit_of_cluster = {x: 1 << i for i, x in enumerate(x for x, n in seen.items() if n > 1)}
    pieces = [(min(capacity, size - start), item, start) for item, size in enumerate(sizes) for start in range(0, size, capacity)]
    pieces.sort(key=lambda x: (-x[0], x[1], x[2]))
    bins = Bins()
    return [
        (item, start, size, *bins.put(size, bit_of_source[sources[item]], bit_of_cluster.get(clusters[item], 0), capacity))
        for size, item, start in pieces
    ]


def text_marks(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words, and marks that near copies share; the first is the hash of the whole text.

    Words are divided by ASCII white space, A-Z are lowered; fewer than five words form one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0, np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - WIDTH + 1)
    shingles = sum(hashes[i : i + n] * PLACES[i] for i in range(min(WIDTH, len(words))))
    shingles = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(HASHES), (1 << 32) - 1, np.uint32)
    for start in range(0, n, 4096):
        least = np.minimum(least, (shingles[start : start + 4096, None] * HASHES).min(0))
    marks = (least.reshape(MARKS, LEAST) * JOINS).sum(1, dtype=np.uint64)
    return len(words), np.append(np.uint64(xxh64_intdigest(text)), marks).view(np.int64)


def shared_clusters(marks: list) -> list[int]:
    """For each item the first one that it is connected to by shared marks."""
    first: dict = {}
    outer = list(range(len(marks)))

    def root(i: int) -> int:
        while outer[i] != i:
            outer[i] = outer[outer[i]]
            i = outer[i]
        return i

    for i, own in enumerate(marks):
        for j in {first.setdefault(mark, i) for mark in own}:
            a, b = root(i), root(j)
            outer[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(marks))]


def pack_documents(docs: DataFrame, key: str, source: str, size: Column, cluster: Column, capacity: int = 1024) -> DataFrame:
    """Assign every document to places in bins of ``capacity`` words.

    Returns one row for each piece of a document: (``key``, start, words, bin, place): words
    ``start`` to ``start + words`` of the document stand at word ``place`` of the bin.  A document
    without words has one row with 0 words and a null bin.  Repeated rows are packed each on its
    own; a null source counts as a source and a null cluster as no duplicate.  ``cluster`` may also
    be an array of marks, of which duplicates share one.
    """
    items = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"), cluster.alias("cluster"))
    if isinstance(items.schema["cluster"].dataType, T.ArrayType):
        items = items.withColumns({"marks": F.col("cluster"), "cluster": F.get("cluster", F.lit(0))})
    groups = max(1, -(-docs.count() // GROUP))
    items = items.withColumn("group", F.pmod(F.xxhash64("key", "cluster", F.lit("group")), F.lit(groups)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "cluster", "size"], ignore_index=True)
        if "marks" in rows:
            clusters = shared_clusters([() if x is None else x.tolist() for x in rows["marks"]])
        else:
            clusters = [("row", i) if pd.isna(x) else x for i, x in enumerate(rows["cluster"])]
        sources = [None if pd.isna(x) else x for x in rows["source"]]
        placed = pack_group(rows["size"].tolist(), sources, clusters, capacity)
        found = pd.DataFrame(placed, columns=["item", "start", "words", "bin", "place"])
        empty = pd.DataFrame({"item": rows.index[rows["size"] == 0], "start": 0, "words": 0, "bin": None, "place": None})
        found["bin"] += int(rows["group"].iat[0]) << 32
        found = pd.concat([x for x in (found, empty) if len(x)]).astype({"bin": "Int64", "place": "Int64"})
        return found.assign(key=rows["key"].to_numpy()[found["item"].to_numpy(int)])[["key", "start", "words", "bin", "place"]]

    kind = items.schema["key"].dataType.simpleString()
    packed = items.groupBy("group").applyInPandas(pack, f"key {kind}, start long, words long, bin long, place long")
    return packed.withColumnRenamed("key", key)


def text_cluster(text: str) -> Column:
    """Exact copies of a text form one cluster of duplicates."""
    return F.when(F.col(text).isNotNull(), F.xxhash64(text))


def pack_texts(docs: DataFrame, key: str, source: str, text: str, capacity: int = 1024) -> DataFrame:
    """Pack documents so that no sequence holds two near copies; see :func:`pack_documents`."""

    def results(texts: pa.Array) -> list[pa.Array]:
        found = [text_marks(x.as_buffer().to_pybytes() if x.is_valid else b"") for x in texts]
        return [pa.array([n for n, _ in found], pa.int64()), pa.array([marks for _, marks in found], pa.list_(pa.int64()))]

    plain = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(text).alias("text"))
    marked = saved(map_text(plain, "text", ["key", "source"], "size long, marks array<long>", results), "marks")
    return pack_documents(marked, "key", "source", F.col("size"), F.col("marks"), capacity).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 words, about two thousand tokens."""
    return pack_texts(table(spark, folder, "documents"), "doc_id", "source", "text")
