"""Bronze batches that land whole or not at all, each with a manifest that proves its content.

Tasks write the envelopes they hold into files of their own.  When all have succeeded, the driver
writes one manifest a batch, by a single move; readers only follow manifests, so a batch becomes
visible in one step.  A failed write leaves no manifest and removes its files; what a killed one
leaves is never read.  Landing a batch again replaces its manifest, not doubles it.

The manifest states the batch's pages, number of assets, bytes and a SHA-256 of each page's text.
:func:`altered_batches` counts and digests the landed text anew and names the batches that differ.
"""

from __future__ import annotations

import hashlib
import json
import sys
import urllib.parse
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from marketflow.functions.jsontext import array_length
from marketflow.functions.timefmt import parse_iso
from marketflow.session import child_names
from marketflow.sources.store import FileStore

# Python code of this module runs inside tasks; ship it by value so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENVELOPE_COLUMNS = ["run_id", "page_number", "ingestion_ts", "source", "data"]
FILE_SCHEMA = "run_id string, page_number int, ingestion_ts string, source string, data string"
MANIFEST_SCHEMA = (
    "run_id string, ingestion_ts string, pages array<int>, assets bigint, payload_bytes bigint, page_digests array<string>, files array<string>"
)


@dataclass
class Landed(WriterCommitMessage):
    """One task's files, and for each run (page, assets, bytes, digest, file, time) of the pages in them."""

    files: list[str]
    pages: dict[str, list[tuple[int, int, int, str, str, str]]]


class BatchWriter(DataSourceWriter):
    def __init__(self, root: str) -> None:
        self.root = root

    def write(self, iterator: Iterator[Row]) -> Landed:
        """Write the rows of each run into a file; rows of a run arrive together."""
        store, landed = FileStore(self.root), Landed([], defaultdict(list))
        lines: list[str] = []
        name, run_id = "", None

        def close() -> None:
            if lines:
                store.write(name, "".join(lines).encode())
                landed.files.append(name)
                lines.clear()

        try:
            for row in iterator:
                if not lines or row["run_id"] != run_id:
                    close()
                    run_id, name = row["run_id"], f"pages/{uuid.uuid4().hex}.json"
                lines.append(json.dumps({c: row[c] for c in ENVELOPE_COLUMNS}) + "\n")
                text = row["data"].encode()
                facts = row["page_number"], row["assets"], len(text), hashlib.sha256(text).hexdigest(), name, row["ingestion_ts"]
                landed.pages[run_id].append(facts)
            close()
        except BaseException:
            # A failed task has no message, so it clears up after itself.
            for written in landed.files:
                store.remove(written)
            raise
        return landed

    def commit(self, messages: list[Landed | None]) -> None:
        batches: dict[str, list] = defaultdict(list)
        for message in messages:
            for run_id, pages in message.pages.items() if message else ():
                batches[run_id].extend(pages)
        for run_id, pages in batches.items():
            numbers, assets, sizes, digests, files, times = zip(*sorted(pages), strict=True)
            manifest = {
                "run_id": run_id, "ingestion_ts": times[0], "pages": numbers, "assets": sum(assets), "payload_bytes": sum(sizes),
                "page_digests": digests, "files": sorted(set(files)),
            }
            FileStore(self.root).write(f"manifests/{urllib.parse.quote(run_id, safe='')}.json", json.dumps(manifest).encode())

    def abort(self, messages: list[Landed | None]) -> None:
        for message in messages:
            for name in message.files if message else ():
                FileStore(self.root).remove(name)


class WholeBatches(DataSource):
    """Write with ``df.write.format("marketflow_batches").mode("append").save(root)``."""

    @classmethod
    def name(cls) -> str:
        return "marketflow_batches"

    def schema(self) -> str:
        return FILE_SCHEMA + ", assets bigint"

    def writer(self, schema, overwrite: bool) -> BatchWriter:
        return BatchWriter(self.options["path"])


def land_batches(envelopes: DataFrame, root: str) -> None:
    """Land envelopes ``(run_id, page_number, ingestion_ts, source, data)``, each run as one batch.

    A page must be there once and a run's pages must all be in the same call.  Many runs share a
    task; only facts about the pages, not their text, come to the driver.
    """
    envelopes.sparkSession.dataSource.register(WholeBatches)
    rows = envelopes.select(*ENVELOPE_COLUMNS, F.coalesce(array_length("data"), F.lit(0)).cast("bigint").alias("assets"))
    rows.repartition("run_id", "page_number").sortWithinPartitions("run_id", "page_number").write.format("marketflow_batches").mode("append").save(root)


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed batch, as its manifest states it."""
    if not child_names(spark, f"{root}/manifests"):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{root}/manifests")


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes of the landed batches: the rows of the files that their manifests name."""
    named = read_manifests(spark, root).select(F.explode("files").alias("file"))
    if not child_names(spark, f"{root}/pages"):
        return spark.createDataFrame([], FILE_SCHEMA)
    rows = spark.read.schema(FILE_SCHEMA).json(f"{root}/pages").withColumn("file", F.concat(F.lit("pages/"), F.col("_metadata.file_name")))
    return rows.join(named, "file", "left_semi").drop("file")


def altered_batches(spark: SparkSession, root: str) -> DataFrame:
    """``run_id`` of the batches whose landed text no longer is what their manifest states."""
    page = F.struct("page_number", F.sha2(F.col("data").cast("binary"), 256).alias("digest"))
    found = read_landed(spark, root).groupBy("run_id").agg(
        F.sort_array(F.collect_list(page)).alias("found"), F.sum(array_length("data")).alias("n"), F.sum(F.octet_length("data")).alias("size")
    )
    same = (
        F.col("found.page_number").eqNullSafe(F.col("pages")) & F.col("found.digest").eqNullSafe(F.col("page_digests"))
        & F.col("n").eqNullSafe(F.col("assets")) & F.col("size").eqNullSafe(F.col("payload_bytes"))
    )
    return read_manifests(spark, root).join(found, "run_id", "left").where(~same).select("run_id")


def landed_summary(manifests: DataFrame) -> DataFrame:
    """The manifests with their time as a timestamp and without file names."""
    return manifests.select("run_id", parse_iso("ingestion_ts").alias("ingestion_ts"), "pages", "assets", "payload_bytes", "page_digests")
