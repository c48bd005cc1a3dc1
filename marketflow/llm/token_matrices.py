"""Token ids of documents, packed into binary matrices for training.

Texts are encoded whole.  Best-fit-decreasing packing fills rows of fixed length, with a segment
tree that finds the smallest sufficient room; a document longer than a row is cut, and no token
is lost.  Each matrix carries the cumulative lengths of its segments and the places where
positions start over.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import table

#: Splits text before the byte-pair merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
#: Tokens that a task gathers before it packs them.
BUFFER = 4_000_000
#: Characters of parts that an encoder remembers before it starts anew.
CACHED = 4_000_000
LONGEST_BLANK = 100_000


class Encoder:
    """Byte-pair encoding that remembers the ids of what stands between single blanks.

    A blank between two other characters always starts a new token, so such parts can be
    encoded on their own.  Texts with two white-space characters in a row are encoded whole.

    The encoder fails on white space of a million characters.  Runs of more than ``LONGEST_BLANK``
    are therefore encoded in pieces of that length; their tokens still give the text back.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.padding = len(ranks)
        self._encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}
        self.held = 0

    def whole(self, text: str) -> list[int]:
        ids, start = [], 0
        for run in re.finditer(r"\s\s+", text) if len(text) > LONGEST_BLANK else ():
            for end in range(run.start() + LONGEST_BLANK, run.end(), LONGEST_BLANK):
                ids += self._encode(text[start:end])
                start = end
        return ids + self._encode(text[start:])

    def __call__(self, text: str) -> np.ndarray:
        if re.search(r"\s\s", text):
            return np.array(self.whole(text), np.uint32)
        first, *parts = text.split(" ")
        if self.held > CACHED:
            self.known, self.held = {}, 0
        for part in set(parts).difference(self.known):
            self.known[part] = np.array(self.whole(" " + part), np.uint32).tobytes()
            self.held += len(part) + 1
        return np.frombuffer(b"".join([np.array(self.whole(first), np.uint32).tobytes(), *map(self.known.__getitem__, parts)]), np.uint32)


class RoomTree:
    """A segment tree over room sizes that finds the smallest one in use from a given size on."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.used = bytearray(2 * self.leaves)

    def mark(self, room: int, used: bool) -> None:
        node = room + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def smallest(self, size: int) -> int | None:
        node = size + self.leaves
        while not self.used[node]:
            # Up to the next subtree on the right.
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_rows(lengths: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Rows of (document, start, length), longest pieces placed first."""
    pieces = [(min(capacity, n - start), i, start) for i, n in enumerate(lengths.tolist()) for start in range(0, n, capacity)]
    pieces.sort(key=lambda x: (-x[0], x[1], x[2]))
    tree, open_rows = RoomTree(capacity), [[] for _ in range(capacity + 1)]
    rows: list[list[tuple[int, int, int]]] = []
    for length, doc, start in pieces:
        room = tree.smallest(length)
        if room is None:
            row, room = len(rows), capacity
            rows.append([])
        else:
            row = open_rows[room].pop()
            if not open_rows[room]:
                tree.mark(room, False)
        rows[row].append((doc, start, length))
        if left := room - length:
            if not open_rows[left]:
                tree.mark(left, True)
            open_rows[left].append(row)
    return rows


def token_matrices(docs: DataFrame, key: str, text: str, ranks: str, length: int = 2048, height: int = 64) -> DataFrame:
    """Pack the token ids of all texts into matrices of ``height`` rows (the last of a task may have fewer).

    ``ranks`` is the path of a byte-pair rank file; it is shipped to the executors.  Each matrix has

    * ``n_rows`` and ``ids``: little-endian unsigned ids row by row, of 2 bytes if all ids and the
      padding fit (``id_bytes``), else of 4;
    * ``cu_seqlens``: cumulative lengths of the segments over the whole matrix, padding included;
    * ``position_resets``: the offsets at which positions start over, one for each segment;
    * ``segments``: for each segment the document, the token at which it starts there, and the
      document's ``row``, which tells rows with the same key apart; all are null for padding.

    Texts that are null or empty have no token and no segment.
    """
    name = os.path.basename(ranks)
    docs.sparkSession.sparkContext.addFile(ranks)
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row")).where("text <> ''")
    kind = source.schema["key"].dataType.simpleString()
    schema = (
        "n_rows int, id_bytes int, ids binary, cu_seqlens array<int>, position_resets array<int>, "
        f"segments array<struct<doc:{kind},start:int,row:bigint>>"
    )

    def matrices(keys: list, ids: list[np.ndarray], padding: int) -> Iterator[dict]:
        dtype = np.dtype("<u2" if padding < 1 << 16 else "<u4")
        rows = best_fit_rows(np.array([len(x) for x in ids]), length)
        for top in range(0, len(rows), height):
            block = rows[top : top + height]
            matrix = np.full((len(block), length), padding, dtype)
            ends, segments = [0], []
            for i, row in enumerate(block):
                place = 0
                for doc, start, n in row:
                    matrix[i, place : place + n] = ids[doc][start : start + n]
                    place += n
                    ends.append(i * length + place)
                    segments.append({"doc": keys[doc][0], "start": start, "row": keys[doc][1]})
                if place < length:
                    ends.append((i + 1) * length)
                    segments.append({"doc": None, "start": None, "row": None})
            yield {
                "n_rows": len(block), "id_bytes": dtype.itemsize, "ids": matrix.tobytes(), "cu_seqlens": ends,
                "position_resets": ends[:-1], "segments": segments,
            }

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(SparkFiles.get(name))
        keys: list = []
        ids: list[np.ndarray] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for matrix in matrices(keys, ids, encode.padding):
                yield pa.RecordBatch.from_pylist([matrix], schema=arrow)

        for batch in batches:
            arrow = _arrow_schema(batch.schema.field("key").type)
            for doc, row, body in zip(batch["key"].to_pylist(), batch["row"].to_pylist(), batch["text"], strict=True):
                keys.append((doc, row))
                ids.append(encode(body.as_py()))
                held += len(ids[-1])
                if held >= BUFFER:
                    yield from flush()
                    keys, ids, held = [], [], 0
        if keys:
            yield from flush()

    return source.mapInArrow(pack, schema)


def _arrow_schema(key: pa.DataType) -> pa.Schema:
    numbers = pa.list_(pa.int32())
    segment = pa.struct([("doc", key), ("start", pa.int32()), ("row", pa.int64())])
    return pa.schema([
        ("n_rows", pa.int32()), ("id_bytes", pa.int32()), ("ids", pa.binary()), ("cu_seqlens", numbers),
        ("position_resets", numbers), ("segments", pa.list_(segment)),
    ])


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as packed token matrices; the tokenizers' folder defaults to ``TOKENIZER_DIR``."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    return token_matrices(table(spark, folder, "documents"), "doc_id", "text", ranks)
