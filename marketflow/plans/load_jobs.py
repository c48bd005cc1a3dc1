"""Stage and history jobs: writing the stage, merging it into the day-partitioned history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import gold, merge
from marketflow.schemas import SNAPSHOT_COLUMNS
from marketflow.session import fresh_dir
from marketflow.sources import tables


def _read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, sf_dir, name)


def load_into_history(
    spark: SparkSession, history_path: str, stage: DataFrame, quarantine_path: str, on_duplicate: str = "first_page"
) -> DataFrame:
    """Merge typed stage rows into the history folder, rewriting only the days they touch.

    Null-key rows are appended to the quarantine; the rest are reduced to one
    row per key, the lowest page (``on_duplicate="first_page"``), or the load
    stops before writing if a key occurs twice (``on_duplicate="error"``).
    Only the touched days' partitions are read and replaced, and a repeated
    load leaves them unchanged.  An interrupted earlier load is finished
    first.  Returns the rows that were merged.
    """
    if on_duplicate == "error":
        dupes = merge.duplicate_stage_keys(stage).limit(5).collect()
        if dupes:
            raise ValueError(f"stage holds repeated keys, e.g. {[(r.coin_id, str(r.ingestion_ts)) for r in dupes]}")
    elif on_duplicate != "first_page":
        raise ValueError(f"on_duplicate must be 'first_page' or 'error', not {on_duplicate!r}")
    tables.finish_overwrite(spark, history_path)
    # The incoming rows feed several branches below; compute them once.
    stage = tables.materialize(tables.snapshot_frame(stage), "load_input")
    rejected = merge.null_key_rows(stage)
    rejected.write.mode("append").parquet(quarantine_path)
    kept = tables.with_day(merge.dedupe_first_page(stage))
    days = tables.touched_days(kept)
    current = tables.read_days(spark, history_path, days)
    merged = tables.with_day(merge.upsert(current.drop(tables.DAY_COLUMN), kept.drop(tables.DAY_COLUMN), days))
    tables.overwrite_days(merged, history_path)
    return kept


def bootstrap_history(spark: SparkSession, sf_dir: str) -> str:
    """Store the given history table day-partitioned in a fresh folder of the work root."""
    return tables.write_history(_read(spark, sf_dir, "market_history"), fresh_dir(spark, "history"))


def load_stage_into_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the stage into the day-partitioned history once; return the whole history after the load."""
    run = fresh_dir(spark, "load")
    path = bootstrap_history(spark, sf_dir)
    load_into_history(spark, path, _read(spark, sf_dir, "market_stage"), f"{run}/quarantine")
    return tables.read_history(spark, path)


def upsert_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the same stage twice; the history after the second load equals one load."""
    run = fresh_dir(spark, "load")
    path = bootstrap_history(spark, sf_dir)
    stage = _read(spark, sf_dir, "market_stage")
    load_into_history(spark, path, stage, f"{run}/quarantine")
    load_into_history(spark, path, stage, f"{run}/quarantine")
    return tables.read_history(spark, path)


def daily_rollup_for_days(spark: SparkSession, sf_dir: str, env: str = "dev") -> DataFrame:
    """Load the stage, then recompute the daily mart only for the days the load touched.

    The daily mart is published once in full; afterwards only the touched
    days' rows are replaced, which is what a scheduled run does.
    """
    run = fresh_dir(spark, "load")
    path = bootstrap_history(spark, sf_dir)
    mart_path = f"{run}/daily"
    def daily(df: DataFrame) -> DataFrame:
        return gold.daily_rollup(gold.staging(df))

    daily(tables.read_history(spark, path)).write.partitionBy(tables.DAY_COLUMN).parquet(mart_path)
    kept = load_into_history(spark, path, _read(spark, sf_dir, "market_stage"), f"{run}/quarantine")
    days = tables.touched_days(kept)
    fresh = daily(tables.read_days(spark, path, days).drop(tables.DAY_COLUMN))
    frozen = tables.materialize(fresh, "daily_days")
    frozen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(tables.DAY_COLUMN).parquet(mart_path)
    mart = spark.read.parquet(mart_path)
    return mart.filter(F.col(tables.DAY_COLUMN).isin(days)).select(
        "coin_id", tables.DAY_COLUMN, "avg_price", "max_market_cap", "total_volume"
    )


def upsert_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The merge as a pure transform: history plus stage, null-key stage rows appended."""
    stage = _read(spark, sf_dir, "market_stage")
    source = merge.dedupe_first_page(stage).unionByName(merge.null_key_rows(stage))
    return merge.upsert(_read(spark, sf_dir, "market_history"), source)


def upsert_matched_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return merge.matched_rows(_read(spark, sf_dir, "market_history"), _read(spark, sf_dir, "market_stage"))


def upsert_inserted_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return merge.inserted_rows(_read(spark, sf_dir, "market_history"), _read(spark, sf_dir, "market_stage"))


def duplicate_stage_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return merge.duplicate_stage_keys(_read(spark, sf_dir, "market_stage"))


def dedupe_first_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    return merge.dedupe_first_page(_read(spark, sf_dir, "market_stage"))


def null_key_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return merge.null_key_rows(_read(spark, sf_dir, "market_stage"))


def batch_change_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return merge.batch_change_summary(_read(spark, sf_dir, "market_history"), _read(spark, sf_dir, "market_stage"))


def stage_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    return merge.stage_corrections(_read(spark, sf_dir, "market_history"), _read(spark, sf_dir, "market_stage"))


def stage_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the stage's batches one after another, each replacing the stage; return what it then holds."""
    stage = _read(spark, sf_dir, "market_stage")
    run = fresh_dir(spark, "stage")
    path, name = f"{run}/market_stage", f"stage_{run.rsplit('/', 1)[-1][:12]}"
    for batch in tables.split_batches(stage, f"{run}/batches"):
        tables.write_stage(batch, path)
        tables.external_table(spark, name, path)
    return spark.table(name).select(*SNAPSHOT_COLUMNS)


def stage_external_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Declare a typed catalog table over the stage's Parquet files and scan it whole."""
    location = tables.table_path(sf_dir, "market_stage")
    return tables.external_table(spark, "dev_silver.market_stage_files", location).select(*SNAPSHOT_COLUMNS)


# ---- reference SQL (DuckDB) over the input tables ---------------------------

_KEPT = """
kept AS (SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_id, ingestion_ts ORDER BY page_number) AS k
  FROM market_stage WHERE coin_id IS NOT NULL) WHERE k = 1)
"""


UPSERT_HISTORY_SQL = f"""
WITH {_KEPT}
SELECT h.coin_id,
       CASE WHEN k.coin_id IS NOT NULL THEN k.symbol ELSE h.symbol END AS symbol,
       CASE WHEN k.coin_id IS NOT NULL THEN k.name ELSE h.name END AS name,
       CASE WHEN k.coin_id IS NOT NULL THEN k.current_price ELSE h.current_price END AS current_price,
       CASE WHEN k.coin_id IS NOT NULL THEN k.market_cap ELSE h.market_cap END AS market_cap,
       CASE WHEN k.coin_id IS NOT NULL THEN k.total_volume ELSE h.total_volume END AS total_volume,
       CASE WHEN k.coin_id IS NOT NULL THEN k.page_number ELSE h.page_number END AS page_number,
       h.ingestion_ts,
       CASE WHEN k.coin_id IS NOT NULL THEN k.source ELSE h.source END AS source
FROM market_history h LEFT JOIN kept k ON h.coin_id = k.coin_id AND h.ingestion_ts = k.ingestion_ts
UNION ALL
SELECT * FROM kept k WHERE NOT EXISTS (
  SELECT 1 FROM market_history h WHERE h.coin_id = k.coin_id AND h.ingestion_ts = k.ingestion_ts)
UNION ALL
SELECT * FROM market_stage WHERE coin_id IS NULL
"""

LOAD_STAGE_INTO_HISTORY_SQL = UPSERT_HISTORY_SQL.rsplit("UNION ALL", 1)[0]

UPSERT_MATCHED_ROWS_SQL = f"""
WITH {_KEPT},
hk AS (SELECT coin_id, ingestion_ts, count(*) AS history_rows FROM market_history
       WHERE coin_id IS NOT NULL GROUP BY 1, 2)
SELECT kept.*, hk.history_rows FROM kept JOIN hk USING (coin_id, ingestion_ts)
"""

UPSERT_INSERTED_ROWS_SQL = f"""
WITH {_KEPT}
SELECT * FROM kept k WHERE NOT EXISTS (
  SELECT 1 FROM market_history h WHERE h.coin_id = k.coin_id AND h.ingestion_ts = k.ingestion_ts)
"""

DUPLICATE_STAGE_KEYS_SQL = """
WITH v AS (SELECT coin_id, ingestion_ts, symbol, name, current_price, market_cap, total_volume, count(*) AS n
           FROM market_stage WHERE coin_id IS NOT NULL GROUP BY ALL),
k AS (SELECT coin_id, ingestion_ts, sum(n) AS copies, count(*) AS variants FROM v GROUP BY 1, 2 HAVING sum(n) >= 2),
p AS (SELECT coin_id, ingestion_ts, list_sort(list(page_number)) AS pages FROM market_stage
      WHERE coin_id IS NOT NULL GROUP BY 1, 2)
SELECT k.coin_id, k.ingestion_ts, CAST(k.copies AS BIGINT) AS copies, p.pages, k.variants = 1 AS same_values
FROM k JOIN p USING (coin_id, ingestion_ts)
"""

NULL_KEY_ROWS_SQL = "SELECT * FROM market_stage WHERE coin_id IS NULL"

STAGE_OVERWRITE_SQL = "SELECT * FROM market_stage WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM market_stage)"

STAGE_EXTERNAL_SCAN_SQL = "SELECT * FROM market_stage"

BATCH_CHANGE_SUMMARY_SQL = f"""
WITH {_KEPT},
b AS (SELECT ingestion_ts, count(*) AS row_count, count(*) FILTER (WHERE coin_id IS NULL) AS rejected,
             count(*) FILTER (WHERE coin_id IS NOT NULL) AS known FROM market_stage GROUP BY 1),
c AS (SELECT k.coin_id, k.ingestion_ts,
             bool_or(h.source IS NOT NULL) AS matched,
             bool_or(k.symbol IS DISTINCT FROM h.symbol OR k.name IS DISTINCT FROM h.name
                     OR k.current_price IS DISTINCT FROM h.current_price OR k.market_cap IS DISTINCT FROM h.market_cap
                     OR k.total_volume IS DISTINCT FROM h.total_volume OR k.page_number IS DISTINCT FROM h.page_number
                     OR k.source IS DISTINCT FROM h.source) FILTER (WHERE h.source IS NOT NULL) AS diff
      FROM kept k LEFT JOIN market_history h ON h.coin_id = k.coin_id AND h.ingestion_ts = k.ingestion_ts
      GROUP BY 1, 2),
o AS (SELECT ingestion_ts, count(*) AS kept, count(*) FILTER (WHERE NOT matched) AS inserted,
             count(*) FILTER (WHERE matched AND diff) AS updated,
             count(*) FILTER (WHERE matched AND NOT diff) AS unchanged FROM c GROUP BY 1)
SELECT b.ingestion_ts, b.row_count, b.rejected, b.known - coalesce(o.kept, 0) AS duplicates,
       coalesce(o.inserted, 0) AS inserted, coalesce(o.updated, 0) AS updated, coalesce(o.unchanged, 0) AS unchanged
FROM b LEFT JOIN o USING (ingestion_ts)
"""

UPSERT_REPLAY_SQL = LOAD_STAGE_INTO_HISTORY_SQL

DAILY_ROLLUP_FOR_DAYS_SQL = f"""
SELECT coin_id, CAST(ingestion_ts AS DATE) AS ingestion_date, avg(current_price) AS avg_price,
       max(market_cap) AS max_market_cap, sum(total_volume) AS total_volume
FROM ({LOAD_STAGE_INTO_HISTORY_SQL}) m
WHERE CAST(ingestion_ts AS DATE) IN (SELECT DISTINCT CAST(ingestion_ts AS DATE) FROM market_stage
                                     WHERE coin_id IS NOT NULL)
GROUP BY 1, 2
"""
