"""Helpers shared by the corpus operators: table access, scratch tables, Arrow text maps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.session import work_root

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back, cutting its lineage."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/marketflow/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` fixed parts, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def below_share(key: str, share: Column | float) -> Column:
    """A repeatable pseudo-random choice of about ``share`` of all keys."""
    return F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < share * F.lit(1_000_000)


def map_text(
    df: DataFrame, text: str, keep: Sequence[str], added: str,
    results: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """Append columns that ``results`` computes from each Arrow batch of a text column.

    ``added`` is the schema of the new columns.  A kept column whose name clashes with a
    new one (in any case) gives way to it.  Null texts reach ``results`` as nulls.
    """
    new = T.StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name in keep and f.name.lower() not in taken]
    quoted = lambda name: F.col(f"`{name}`")
    names = [f.name for f in kept] + new.names
    extra = [] if text in names[: len(kept)] else [quoted(text).alias("_text")]
    at = len(kept) if extra else names.index(text)
    source = df.select(*[quoted(f.name) for f in kept], *extra)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *results(batch.columns[at])], names=names)

    return source.mapInArrow(run, T.StructType([*kept, *new]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offset in them; a null is empty."""
    texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]
