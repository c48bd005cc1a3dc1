"""Alerts for assets that leave the feed and for those that come back.

A table of one row per asset, stored with every micro-batch, says in which run it was last served.
An asset's absence is noticed by counting runs, not by rows of its own.  Each micro-batch starts from
the state of the one before and replaces only its own output, so one that is repeated after a
restart gives the same alerts again in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.operators.history import market_rows
from marketflow.operators.sequence import number_rows
from marketflow.schemas import SNAPSHOT_SCHEMA
from marketflow.session import child_names
from marketflow.sources.tables import materialize
from marketflow.streaming.changelog import has_epochs, run_to_end
from marketflow.streaming.jobs import StreamFolders, read_stream

MISSED_RUNS = 24
#: ``run`` is the number of the run that last served the asset; the row without an id stands for the newest run.
STATE_SCHEMA = "coin_id string, run bigint, seen timestamp_ntz, gone boolean"
ALERT_SCHEMA = "coin_id string, alert string, alert_ts timestamp_ntz, last_seen timestamp_ntz"


def exit_alerts(rows: DataFrame, state: DataFrame, missed: int = MISSED_RUNS) -> tuple[DataFrame, DataFrame]:
    """(alerts, new state) after further market rows; both are stored tables.

    ``rows`` must not be older than those before them; rows of a run that came last are counted to it.
    """
    newest = state.where("coin_id is null").first()
    count, last = (newest["run"], newest["seen"]) if newest else (0, None)
    served = materialize(rows.select("coin_id", F.col("ingestion_ts").alias("seen")).distinct(), "served")
    later = served.select("seen").distinct().where(F.lit(True) if last is None else F.col("seen") > F.lit(last))
    runs = number_rows(later.withColumn("all", F.lit(0)), ["all"], "seen", out="run").select("seen", (F.col("run") + count).cast("bigint").alias("run"))
    if last is not None:
        runs = runs.unionByName(rows.sparkSession.createDataFrame([(last, count)], "seen timestamp_ntz, run bigint"))
    runs = materialize(runs, "runs")
    total, end = runs.agg(F.max("run"), F.max("seen")).first()
    total = total or 0
    # An asset is served at most once a run.
    seen = served.where("coin_id is not null").join(runs, "seen").select("coin_id", "run", "seen", F.lit(False).alias("gone"))
    by_run = Window.partitionBy("coin_id").orderBy("run", F.col("gone").desc())
    turns = state.where("coin_id is not null").unionByName(seen).withColumn("next", F.lead("run").over(by_run)).withColumn("next_seen", F.lead("seen").over(by_run))
    turns = materialize(turns, "turns")
    away = turns.where(F.coalesce("next", F.lit(total + 1)) - F.col("run") > missed)
    left = away.where("not gone").withColumn("run", F.col("run") + missed).join(runs.withColumnRenamed("seen", "alert_ts"), "run")
    alerts = left.select("coin_id", F.lit("left").alias("alert"), "alert_ts", F.col("seen").alias("last_seen")).unionByName(
        away.where("next is not null").select("coin_id", F.lit("returned").alias("alert"), F.col("next_seen").alias("alert_ts"), F.col("seen").alias("last_seen"))
    )
    now = turns.where("next is null").select("coin_id", "run", "seen", (F.lit(total) - F.col("run") >= missed).alias("gone"))
    mark = rows.sparkSession.createDataFrame([(None, total, end, False)] if total else [], STATE_SCHEMA)
    return materialize(alerts, "alerts"), materialize(now.unionByName(mark), "feed_state")


def exit_alert_stream(spark: SparkSession, folders: StreamFolders, missed: int = MISSED_RUNS, max_files: int | None = None) -> DataFrame:
    """Alerts over the history, read as a stream in the order of time, up to the end of its input."""
    alerts_at, state_at = f"{folders.sink}/alerts", f"{folders.sink}/state"

    def judge(batch: DataFrame, epoch: int) -> None:
        before = [n for name in child_names(spark, state_at) if name.startswith("epoch=") and (n := int(name.removeprefix("epoch="))) < epoch]
        state = spark.read.schema(STATE_SCHEMA).parquet(f"{state_at}/epoch={max(before)}") if before else spark.createDataFrame([], STATE_SCHEMA)
        alerts, state = exit_alerts(market_rows(batch), state, missed)
        alerts.write.mode("overwrite").parquet(f"{alerts_at}/epoch={epoch}")
        state.write.mode("overwrite").parquet(f"{state_at}/epoch={epoch}")

    source = read_stream(spark, folders, SNAPSHOT_SCHEMA, max_files)
    run_to_end(source.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(judge).trigger(availableNow=True).start())
    if not has_epochs(spark, alerts_at):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_at).select("coin_id", "alert", "alert_ts", "last_seen")


def feed_exit_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assets that missed 24 market runs in a row, and their returns."""
    return exit_alert_stream(spark, StreamFolders.fresh(spark, sf_dir, "market_history.parquet", "exits"))


FEED_EXIT_ALERTS_SQL = f"""
WITH m AS (SELECT DISTINCT coin_id, ingestion_ts AS t FROM market_history WHERE source <> 'ticker_poll'),
r AS (SELECT t, row_number() OVER (ORDER BY t) AS run FROM (SELECT DISTINCT t FROM m)),
s AS (SELECT coin_id, t, run, lead(run) OVER w AS next, lead(t) OVER w AS next_t FROM m JOIN r USING (t) WHERE coin_id IS NOT NULL
      WINDOW w AS (PARTITION BY coin_id ORDER BY t)),
a AS (SELECT * FROM s WHERE coalesce(next, (SELECT max(run) + 1 FROM r)) - run > {MISSED_RUNS})
SELECT coin_id, 'left' AS alert, r.t AS alert_ts, a.t AS last_seen FROM a JOIN r ON r.run = a.run + {MISSED_RUNS}
UNION ALL SELECT coin_id, 'returned', next_t, t FROM a WHERE next IS NOT NULL
"""
