"""Document fingerprints from content-defined chunks.

A gear hash over the last 32 bytes decides where a text is cut, so an insertion moves only the
cuts around it.  Cuts are normalised: a strict rule holds until a chunk has its normal length and a
loose one after it.  A fingerprint is the set of chunk digests with their lengths; two
fingerprints are as alike as the shorter text's length is contained in the other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from marketflow.llm.common import table

LEAST, NORMAL, MOST = 12, 40, 255
#: Hash bits that must be zero at a cut: 1 place in 256 before the normal length, 1 in 16 after it.
STRICT, LOOSE = np.uint32(0xFF << 24), np.uint32(0xF << 28)
GEAR = np.random.default_rng(9).integers(0, 1 << 32, 256, dtype=np.uint32)
REACH, SLAB = 32, 1 << 20


def _cuts(data: np.ndarray) -> tuple[list[int], list[int]]:
    """Ends of possible chunks by the strict and by the loose rule; none splits a character."""
    strict, loose = [], []
    for start in range(0, len(data), SLAB):
        first = max(0, start - REACH)
        part = data[first : start + SLAB + 1]
        gear = GEAR[part]
        for shift in (1, 2, 4, 8, 16):
            # After each step a place sums up twice as many bytes.
            gear[shift:] += gear[:-shift] << np.uint32(shift)
        at = np.flatnonzero((gear & LOOSE) == 0)
        at = at[(at >= start - first) & (at < start - first + SLAB) & (at + 1 < len(part))]
        at = at[(part[at + 1] & 0xC0) != 0x80]
        loose += (at + first + 1).tolist()
        strict += (at[(gear[at] & STRICT) == 0] + first + 1).tolist()
    return strict, loose


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks that make up the UTF-8 bytes of a text."""
    strict, loose = _cuts(np.frombuffer(data, np.uint8))
    ends, at, n = [], 0, len(data)
    while n - at > LEAST:
        i = bisect_left(strict, at + LEAST)
        if i < len(strict) and strict[i] < at + NORMAL:
            at = strict[i]
        else:
            j = bisect_left(loose, at + NORMAL)
            end = min(at + MOST, n)
            if j < len(loose) and loose[j] <= end:
                end = loose[j]
            while end < n and data[end] & 0xC0 == 0x80:
                end -= 1
            at = end
        ends.append(at)
    if at < n:
        ends.append(n)
    return ends


def chunk_set(text: str) -> np.ndarray:
    """The text's distinct chunks in order, each as 32 bits of digest and 8 bits of length."""
    raw = text.encode("utf-8", "surrogatepass")
    ends = chunk_ends(raw)
    return np.unique(np.array([xxh32_intdigest(raw[a:b]) << 8 | b - a for a, b in zip([0, *ends], ends, strict=False)], np.uint64))


def fingerprint_text(chunks: np.ndarray) -> str:
    """Ten hexadecimal digits for each chunk; empty for an empty text."""
    return chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Length of the common chunks over that of the shorter text's distinct chunks; 1 for two empty texts."""
    weight = lambda chunks: int((chunks & np.uint64(255)).sum())
    least = min(weight(one), weight(other))
    return weight(np.intersect1d(one, other, True)) / least if least else float(len(one) == len(other))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as many first characters of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_following(docs: DataFrame, key: str, text: str, parts: int) -> DataFrame:
    """Deal documents to ``parts`` ranges of their key: (key, text, part, guest).

    The first document of each range is also a guest at the end of the range before, and the very
    first one at the end of the last, so each range holds the follower of all its own documents.
    """
    keys = docs.select(F.col(key).alias("key"))
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)]) if parts > 1 else F.array(F.lit(0.5))
    found = keys.agg(F.min("key").alias("first"), F.percentile_approx("key", shares, F.lit(100 * parts)).alias("bounds")).head()
    starts = sorted({*(found["bounds"] or []), found["first"]} - {None})
    bounds = F.array(*map(F.lit, starts)) if starts else F.array().cast("array<long>")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    part = F.greatest(F.lit(1), F.size(F.filter(bounds, lambda x: x <= F.col("key"))))
    guest = F.when(F.array_contains(bounds, F.col("key")), F.when(F.col("part") > 1, F.col("part") - 1).otherwise(max(len(starts), 1)))
    places = F.array_compact(F.array(F.struct(F.col("part"), F.lit(False).alias("guest")), F.when(guest.isNotNull(), F.struct(guest.alias("part"), F.lit(True).alias("guest")))))
    return rows.withColumn("part", part).withColumn("place", F.explode(places)).select("key", "text", "place.*")


def fingerprint_documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare both with the original.

    The edited copy borrows from the next document by ascending key (the first, after the last).
    Returns (``key``, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next).  Null texts count as empty.  Keys are whole numbers without nulls; rows that
    repeat a key follow one another in any order.
    """
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = with_following(docs, key, text, parts)
    names = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None
        for batch in batches:
            rows = []
            for doc, body, part, guest in zip(batch["key"].to_pylist(), batch["text"], batch["part"].to_pylist(), batch["guest"].to_pylist(), strict=True):
                text = body.as_py()
                chunks = chunk_set(text)
                if last and last[3] == part:
                    before, old, own, _ = last
                    changed = edited(old, text)
                    new = chunk_set(changed)
                    digest = sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
                    rows.append((before, len(old), digest, fingerprint_text(own), fingerprint_text(new), likeness(own, new), likeness(own, chunks)))
                # Repeated keys bring several guests; the first of them ends the range.
                last = None if guest else (doc, text, chunks, part)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=names)

    schema = "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    ordered = dealt.repartition("part").sortWithinPartitions("part", "guest", "key")
    return ordered.mapInArrow(compare, schema).withColumnRenamed("key", key)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_documents(table(spark, folder, "documents"), "doc_id", "text")
