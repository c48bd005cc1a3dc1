"""Parquet tables of the pipeline and their catalog entries.

* :func:`read_table` scans one of the given Parquet tables in a folder.
* :func:`write_stage` replaces the stage's files with the newest batch.
* :func:`external_table` declares a typed catalog table over a folder.
* :func:`write_history` / :func:`read_history` keep the history partitioned by
  the calendar date of ``ingestion_ts``; a time range prunes day partitions.
* :func:`overwrite_days` rewrites only given day partitions.
* :func:`publish_view` / :func:`publish_table` put the staging view and the gold
  marts into ``<env>_staging`` and ``<env>_gold``.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.timefmt import calendar_date, epoch_micros
from marketflow.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_DDL
from marketflow.session import child_names, fresh_dir, path_exists, remove_own_dir, work_root, write_marker

DAY_COLUMN = "ingestion_date"
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    for part in name.split("."):
        if not _IDENT.match(part):
            raise ValueError(f"not a plain identifier: {name!r}")
    return name


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def snapshot_frame(df: DataFrame) -> DataFrame:
    """The nine snapshot columns in their fixed order and types."""
    return df.select(*[F.col(c).cast(t) for c, t in zip(SNAPSHOT_COLUMNS, _snapshot_types())])


def _snapshot_types() -> list[str]:
    return [part.strip().split(" ", 1)[1] for part in SNAPSHOT_DDL.split(",")]


# ---- stage -----------------------------------------------------------------

def write_stage(df: DataFrame, path: str) -> str:
    """Replace the stage's whole content with ``df``."""
    snapshot_frame(df).write.mode("overwrite").parquet(path)
    return path


def external_table(spark: SparkSession, name: str, location: str, ddl: str = SNAPSHOT_DDL) -> DataFrame:
    """Declare ``name`` as a typed Parquet table over ``location`` and scan it whole.

    An earlier declaration of the name is replaced (the files at a table's
    location are never touched by dropping it).  The catalog caches file
    listings, so the table is refreshed; a scan after the files change sees the
    new content.
    """
    _ident(name)
    if "." in name:
        ensure_schema(spark, name.split(".")[0])
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def ensure_schema(spark: SparkSession, schema: str) -> None:
    """Create a catalog schema with its location under the work root."""
    _ident(schema)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{work_root(spark)}/marketflow/catalog/{schema}.db'")


# ---- history ---------------------------------------------------------------

def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY_COLUMN, calendar_date("ingestion_ts"))


def write_history(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write snapshot rows partitioned by the calendar date of ``ingestion_ts``.

    ``rebalance`` on the day spreads each day over evenly sized files, so a
    day holding a hot share of rows is not written by one task.
    """
    out = with_day(snapshot_frame(df)).hint("rebalance", DAY_COLUMN)
    out.write.mode(mode).partitionBy(DAY_COLUMN).parquet(path)
    return path


def read_history(
    spark: SparkSession,
    path: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    keep_day: bool = False,
) -> DataFrame:
    """Scan the history, ``start <= ingestion_ts < end`` when bounds are given.

    The bounds are also applied to the day column, which is what lets the
    scan skip partitions: a filter on the timestamp alone prunes none.
    """
    df = spark.read.schema(f"{SNAPSHOT_DDL}, {DAY_COLUMN} DATE").parquet(path)
    if start is not None:
        s = F.lit(start).cast("timestamp_ntz")
        df = df.filter((F.col(DAY_COLUMN) >= F.to_date(s)) & (F.col("ingestion_ts") >= s))
    if end is not None:
        e = F.lit(end).cast("timestamp_ntz")
        df = df.filter((F.col(DAY_COLUMN) <= F.to_date(e)) & (F.col("ingestion_ts") < e))
    return df if keep_day else df.drop(DAY_COLUMN)


def touched_days(days: DataFrame) -> list[dt.date]:
    """Distinct values of ``ingestion_date``; one per calendar day, so the list stays small."""
    return sorted(r[0] for r in days.select(DAY_COLUMN).distinct().collect() if r[0] is not None)


def read_days(spark: SparkSession, path: str, days: DataFrame | list[dt.date]) -> DataFrame:
    """History rows of the given days, day column kept; only those day partitions are listed and read.

    The days are a literal list, so the filter prunes partitions at planning
    time (a join with a computed day set would not prune without a selective
    predicate on its side).
    """
    wanted = touched_days(days) if isinstance(days, DataFrame) else sorted(days)
    full = spark.read.schema(f"{SNAPSHOT_DDL}, {DAY_COLUMN} DATE").parquet(path)
    if not wanted:
        return full.filter(F.lit(False))
    return full.filter(F.col(DAY_COLUMN).isin(wanted))


def overwrite_days(df: DataFrame, path: str) -> None:
    """Replace exactly the day partitions present in ``df`` (which carries ``ingestion_date``).

    ``df`` may read from ``path`` itself, and an overwrite deletes old files before the new ones
    arrive.  So the new content is first written beside the history, in ``<path>.loads``.  If the
    overwrite is interrupted, that copy is complete and :func:`finish_overwrite` applies it.  Once
    its days are in place the copy is marked as done and only then removed, so that no later load
    applies what an interrupted removal left of it.
    """
    spark = df.sparkSession
    copy = f"{_loads(path)}/{uuid.uuid4().hex}"
    df.select(*SNAPSHOT_COLUMNS, DAY_COLUMN).write.parquet(copy)
    _replace_days(spark, copy, path)
    write_marker(spark, f"{copy}.done")
    remove_own_dir(spark, copy)
    remove_own_dir(spark, f"{copy}.done")


def replace_days(df: DataFrame, path: str, days: list[dt.date]) -> None:
    """Make ``days`` of a day-partitioned table hold just the rows of ``df``; a day without rows becomes empty.

    ``df`` should be a stored table.  It must not read from ``path``, so that an interrupted call can
    simply be repeated.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY_COLUMN).parquet(path)
    held = child_names(df.sparkSession, path)
    for day in set(days) - set(touched_days(df)):
        if f"{DAY_COLUMN}={day}" in held:
            df.limit(0).drop(DAY_COLUMN).write.mode("overwrite").parquet(f"{path}/{DAY_COLUMN}={day}")


def _loads(path: str) -> str:
    return f"{path.rstrip('/')}.loads"


def _replace_days(spark: SparkSession, copy: str, path: str) -> None:
    (
        spark.read.schema(f"{SNAPSHOT_DDL}, {DAY_COLUMN} DATE").parquet(copy).hint("rebalance", DAY_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY_COLUMN)
        .parquet(path)
    )


def finish_overwrite(spark: SparkSession, path: str) -> None:
    """Apply the new days of an interrupted :func:`overwrite_days`; every load starts with this.

    A copy without ``_SUCCESS`` never reached the overwrite and is left alone.  An applied copy is
    marked as done, not removed, since another run made it.
    """
    names = child_names(spark, _loads(path))
    for name in names:
        copy = f"{_loads(path)}/{name}"
        if not name.endswith(".done") and f"{name}.done" not in names and path_exists(spark, f"{copy}/_SUCCESS"):
            _replace_days(spark, copy, path)
            write_marker(spark, f"{copy}.done")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a scratch table under the work root and scan it back.

    Cuts the lineage where several branches of a later plan read the same
    expensive input, so it is computed once, and a lost executor does not
    force the whole chain to be recomputed.
    """
    path = fresh_dir(df.sparkSession, f"scratch/{name}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_batches(rows: DataFrame, path: str) -> list[DataFrame]:
    """Store snapshot rows by snapshot time and return each time's rows, oldest first, to be read on their own.

    The list has one entry per market run.
    """
    rows.withColumn("batch", epoch_micros("ingestion_ts")).write.mode("overwrite").partitionBy("batch").parquet(path)
    times = sorted(int(name.removeprefix("batch=")) for name in child_names(rows.sparkSession, path) if name.startswith("batch="))
    return [rows.sparkSession.read.schema(SNAPSHOT_DDL).parquet(f"{path}/batch={time}") for time in times]


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows that :func:`split_batches` stored."""
    if not any(name.startswith("batch=") for name in child_names(spark, path)):
        return spark.createDataFrame([], SNAPSHOT_DDL)
    return spark.read.schema(SNAPSHOT_DDL).parquet(path).select(*SNAPSHOT_COLUMNS)


def append_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append rows to a catalog table; not idempotent, like ``INSERT INTO``."""
    rows.write.insertInto(_ident(table))


# ---- published objects -----------------------------------------------------

def register_history(spark: SparkSession, path: str, env: str = "dev") -> str:
    """Catalog table ``<env>_silver.market_history`` over a history folder."""
    name = f"{_ident(env)}_silver.market_history"
    ensure_schema(spark, f"{env}_silver")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({SNAPSHOT_DDL}, {DAY_COLUMN} DATE) USING parquet "
        f"PARTITIONED BY ({DAY_COLUMN}) LOCATION '{path}'"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def publish_view(spark: SparkSession, name: str, select_sql: str, env: str = "dev") -> str:
    """``CREATE OR REPLACE VIEW <env>_staging.<name>``; the view reads its tables at query time."""
    full = f"{_ident(env)}_staging.{_ident(name)}"
    ensure_schema(spark, f"{env}_staging")
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS {select_sql}")
    return full


def publish_table(df: DataFrame, name: str, env: str = "dev") -> str:
    """Replace ``<env>_gold.<name>`` in full with ``df``.

    The content is written to a fresh folder and the table is then pointed at
    it, so a reader never sees a half-written mart and the new content may be
    computed from the old one.
    """
    spark = df.sparkSession
    full = f"{_ident(env)}_gold.{_ident(name)}"
    ensure_schema(spark, f"{env}_gold")
    location = fresh_dir(spark, f"gold/{env}/{name}")
    df.write.mode("overwrite").parquet(location)
    if spark.catalog.tableExists(full):
        if spark.table(full).dtypes == df.dtypes:
            # Readers find either the old or the new content, never no table.
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
            spark.catalog.refreshTable(full)
            return full
        spark.sql(f"DROP TABLE {full}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE {full} ({cols}) USING parquet LOCATION '{location}'")
    return full
