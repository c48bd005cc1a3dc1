"""A stored daily mart that follows each load by the load's own changes.

The mart keeps sums and counts besides its peak cap.  For each history row that a load replaces,
the old values are taken back and the new ones added, so no other row of the asset's day is read.
Two cases can't be answered that way and are read again from the history: a peak whose row lost it,
and a sum that is tiny beside what was taken from it, where rounding would show.

Changes are stored before the load begins.  If a run stops before they are applied, the next one
rebuilds the days concerned from the history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import merge
from marketflow.plans.load_jobs import LOAD_STAGE_INTO_HISTORY_SQL, bootstrap_history, load_into_history
from marketflow.schemas import DAILY_COLUMNS, KEY_COLUMNS, MEASURE_COLUMNS
from marketflow.session import child_names, fresh_dir, path_exists, remove_own_dir, write_marker
from marketflow.sources import tables
from marketflow.sources.tables import DAY_COLUMN

GROUP = ["coin_id", DAY_COLUMN]
SUMS = ["price_sum", "price_n", "max_market_cap", "volume_sum", "volume_n"]
MART_SCHEMA = f"coin_id string, price_sum double, price_n bigint, max_market_cap double, volume_sum double, volume_n bigint, {DAY_COLUMN} date"
#: A sum this much smaller than what was taken from it is added up anew.
CANCELLED = 1e-4


def daily_sums(history: DataFrame) -> DataFrame:
    """The mart's rows, from snapshot rows with their day."""
    return history.groupBy(*GROUP).agg(
        F.sum("current_price").alias("price_sum"), F.count("current_price").alias("price_n"), F.max("market_cap").alias("max_market_cap"),
        F.sum("total_volume").alias("volume_sum"), F.count("total_volume").alias("volume_n"),
    ).select("coin_id", *SUMS, DAY_COLUMN)


def build_mart(spark: SparkSession, history_path: str, path: str) -> None:
    """Store the mart of the whole history, by day."""
    daily_sums(tables.read_history(spark, history_path, keep_day=True)).write.partitionBy(DAY_COLUMN).parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MART_SCHEMA).parquet(path)


def _mart_values(prefix: str = "") -> list:
    """Mean price, peak cap and volume from stored sums; null where no value is known."""
    c = lambda name: F.col(f"{prefix}{name}")
    return [F.try_divide(c("price_sum"), c("price_n")), c("max_market_cap"), F.when(c("volume_n") > 0, c("volume_sum"))]


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The daily mart: mean price, peak cap and summed volume per asset and day."""
    return _stored(spark, path).select(*GROUP, *[v.alias(c) for v, c in zip(_mart_values(), DAILY_COLUMNS[2:], strict=True)])


def load_changes(current: DataFrame, kept: DataFrame) -> DataFrame:
    """Per asset and day what the load of ``kept`` changes in the history rows ``current`` of its days."""
    held = current.select(*KEY_COLUMNS, F.lit(True).alias("held"), *[F.col(m).alias(f"old_{m}") for m in MEASURE_COLUMNS])
    rows = kept.join(held, KEY_COLUMNS, "left").withColumn("added", F.col("held").isNull())
    changed = [~F.col(m).eqNullSafe(F.col(f"old_{m}")) for m in MEASURE_COLUMNS]
    rows = rows.filter(F.col("added") | changed[0] | changed[1] | changed[2])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return rows.groupBy(*GROUP).agg(
        F.count(F.when(F.col("added"), 1)).alias("rows_added"), F.count(F.when(~F.col("added"), 1)).alias("rows_changed"),
        *[f(c).alias(f"{side}_{name}") for side, prefix in (("gained", ""), ("lost", "old_"))
          for name, f, c in (("price_sum", total, f"{prefix}current_price"), ("price_n", F.count, f"{prefix}current_price"),
                             ("volume_sum", total, f"{prefix}total_volume"), ("volume_n", F.count, f"{prefix}total_volume"),
                             ("max_market_cap", F.max, f"{prefix}market_cap"))],
    )


def apply_changes(mart: DataFrame, changes: DataFrame) -> DataFrame:
    """The changes with the groups' sums before (``old_``) and after them, and whether they must be read ``again``."""
    old = mart.select(*GROUP, F.lit(True).alias("known"), *[F.col(c).alias(f"old_{c}") for c in SUMS]).withColumnRenamed("coin_id", "_coin").withColumnRenamed(DAY_COLUMN, "_day")
    both = changes.join(old, F.col("coin_id").eqNullSafe(F.col("_coin")) & (F.col(DAY_COLUMN) == F.col("_day")), "left").drop("_coin", "_day")
    after, again = {}, F.col("lost_max_market_cap") >= F.col("old_max_market_cap")
    for name in ("price", "volume"):
        before = F.coalesce(F.col(f"old_{name}_sum"), F.lit(0.0))
        after[f"{name}_sum"] = before - F.col(f"lost_{name}_sum") + F.col(f"gained_{name}_sum")
        after[f"{name}_n"] = F.coalesce(F.col(f"old_{name}_n"), F.lit(0)) - F.col(f"lost_{name}_n") + F.col(f"gained_{name}_n")
        taken = F.abs(F.col(f"lost_{name}_sum"))
        # A sum that holds an infinity can't be taken back either.
        again = F.coalesce(again, F.lit(False)) | (taken > 0) & ~(F.abs(after[f"{name}_sum"]) > CANCELLED * taken) | F.isnan(after[f"{name}_sum"])
    after["max_market_cap"] = F.greatest("old_max_market_cap", "gained_max_market_cap")
    return both.select(
        *GROUP, F.col("known").isNotNull().alias("known"), "rows_added", "rows_changed", *[f"old_{c}" for c in SUMS],
        *[after[c].alias(c) for c in SUMS], F.coalesce(again, F.lit(False)).alias("again"),
    )


def _finish(spark: SparkSession, history_path: str, path: str) -> None:
    """Rebuild the days whose changes an interrupted run stored but never applied."""
    names = child_names(spark, f"{path}.changes")
    for name in names:
        pending = f"{path}.changes/{name}"
        if not name.endswith(".done") and f"{name}.done" not in names and path_exists(spark, f"{pending}/_SUCCESS"):
            days = tables.touched_days(spark.read.parquet(pending))
            tables.replace_days(tables.materialize(daily_sums(tables.read_days(spark, history_path, days)), "mart_days"), path, days)
            write_marker(spark, f"{pending}.done")


def load_with_mart(spark: SparkSession, history_path: str, path: str, stage: DataFrame, quarantine_path: str) -> DataFrame:
    """Load ``stage`` into the history and carry its changes into the mart at ``path``; return the mart rows that changed."""
    tables.finish_overwrite(spark, history_path)
    _finish(spark, history_path, path)
    stage = tables.materialize(tables.snapshot_frame(stage), "mart_stage")
    # Chosen once, so that the load keeps the same of several tied rows.
    kept = tables.materialize(tables.with_day(merge.dedupe_first_page(stage)), "mart_kept")
    days = tables.touched_days(kept)
    changes = load_changes(tables.read_days(spark, history_path, days).drop(DAY_COLUMN), kept)
    pending = f"{path}.changes/{uuid.uuid4().hex}"
    changes.write.parquet(pending)
    load_into_history(spark, history_path, kept.drop(DAY_COLUMN).unionByName(merge.null_key_rows(stage)), quarantine_path)

    changes = spark.read.schema(changes.schema).parquet(pending)
    days = tables.touched_days(changes)
    mart = _stored(spark, path).filter(F.col(DAY_COLUMN).isin(days) if days else F.lit(False))
    found = tables.materialize(apply_changes(mart, changes), "mart_changes")
    again = found.filter("again").select(*GROUP)
    reread = daily_sums(tables.read_days(spark, history_path, tables.touched_days(again)).join(again, GROUP, "left_semi"))
    facts = [*GROUP, "known", "rows_added", "rows_changed", *[f"old_{c}" for c in SUMS]]
    found = tables.materialize(found.filter("not again").drop("again").unionByName(found.filter("again").select(*facts).join(reread, GROUP)), "mart_changed")

    same = F.col("coin_id") == F.col("_coin")
    changed = found.select(F.col("coin_id").alias("_coin"), F.col(DAY_COLUMN).alias("_day"))
    rest = mart.join(changed, same & (F.col(DAY_COLUMN) == F.col("_day")), "left_anti")
    new_days = tables.materialize(rest.unionByName(found.select("coin_id", *SUMS, DAY_COLUMN)), "mart_days")
    if days:
        tables.replace_days(new_days, path, days)
    write_marker(spark, f"{pending}.done")
    remove_own_dir(spark, pending)
    old, new = _mart_values("old_"), _mart_values()
    values = [v.alias(f"{side}_{c}") for c, *pair in zip(DAILY_COLUMNS[2:], old, new, strict=True) for side, v in zip(("old", "new"), pair, strict=True)]
    return found.select(*GROUP, F.when(F.col("known"), F.lit("update")).otherwise(F.lit("insert")).alias("change"), "rows_added", "rows_changed", *values)


def maintain_daily_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the stage into the history, update the stored daily mart by the load's changes and list the rows that changed."""
    run, history_path = fresh_dir(spark, "mart"), bootstrap_history(spark, sf_dir)
    build_mart(spark, history_path, f"{run}/daily")
    return load_with_mart(spark, history_path, f"{run}/daily", tables.read_table(spark, sf_dir, "market_stage"), f"{run}/quarantine")


# ---- reference SQL (DuckDB) over the input tables ---------------------------

_DAILY = """SELECT coin_id, CAST(ingestion_ts AS DATE) AS ingestion_date, avg(current_price) AS avg_price, max(market_cap) AS max_market_cap,
  sum(total_volume) AS total_volume FROM {rows} GROUP BY 1, 2"""

MAINTAIN_DAILY_MART_SQL = f"""
WITH loaded AS ({LOAD_STAGE_INTO_HISTORY_SQL}),
kept AS (SELECT DISTINCT coin_id, ingestion_ts FROM market_stage WHERE coin_id IS NOT NULL),
before AS (SELECT h.*, row_number() OVER (PARTITION BY coin_id, ingestion_ts ORDER BY current_price, market_cap, total_volume) AS k
           FROM market_history h JOIN kept USING (coin_id, ingestion_ts)),
after AS (SELECT l.coin_id, l.ingestion_ts, any_value(l.current_price) AS p, any_value(l.market_cap) AS c, any_value(l.total_volume) AS v
          FROM loaded l JOIN kept USING (coin_id, ingestion_ts) GROUP BY 1, 2),
ch AS (SELECT a.coin_id, CAST(a.ingestion_ts AS DATE) AS ingestion_date, count(*) FILTER (b.k IS NULL) AS rows_added, count(*) FILTER (b.k IS NOT NULL) AS rows_changed
       FROM after a LEFT JOIN before b ON a.coin_id = b.coin_id AND a.ingestion_ts = b.ingestion_ts
       WHERE b.k IS NULL OR a.p IS DISTINCT FROM b.current_price OR a.c IS DISTINCT FROM b.market_cap OR a.v IS DISTINCT FROM b.total_volume GROUP BY 1, 2),
o AS ({_DAILY.format(rows="market_history")}), n AS ({_DAILY.format(rows="loaded")})
SELECT ch.coin_id, ch.ingestion_date, CASE WHEN o.coin_id IS NULL THEN 'insert' ELSE 'update' END AS change, rows_added, rows_changed,
       o.avg_price AS old_avg_price, n.avg_price AS new_avg_price, o.max_market_cap AS old_max_market_cap, n.max_market_cap AS new_max_market_cap,
       o.total_volume AS old_total_volume, n.total_volume AS new_total_volume
FROM ch JOIN n ON n.coin_id = ch.coin_id AND n.ingestion_date = ch.ingestion_date LEFT JOIN o ON o.coin_id = ch.coin_id AND o.ingestion_date = ch.ingestion_date
"""
