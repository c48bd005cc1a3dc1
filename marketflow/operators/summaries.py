"""Stored daily price summaries that merge into summaries of any period.

Per asset and day the table keeps the number of prices, a quantile sketch and a distinct-count
sketch.  Sketches of several days merge into one of the period, so a question about a month reads
thirty small rows of an asset instead of all its snapshots.  A load changes only the summaries of
the days it touched.

With :data:`QUANTILE_SIZE` the position of a quantile is off by about 0.3 % of the prices at most;
up to that many prices it is exact.  Distinct counts are exact up to ``2 ** DISTINCT_BITS`` prices,
beyond that the standard error is 0.8 %.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.sources.tables import DAY_COLUMN, materialize, read_days, replace_days, with_day

QUANTILE_SIZE = 1024
DISTINCT_BITS = 14
SUMMARY_SCHEMA = f"coin_id string, n bigint, prices binary, different binary, {DAY_COLUMN} date"


def daily_summaries(history: DataFrame) -> DataFrame:
    """One summary per asset and day with a known price."""
    rows = with_day(history.filter(F.col("coin_id").isNotNull() & F.col("current_price").isNotNull()))
    return rows.groupBy("coin_id", DAY_COLUMN).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("current_price", F.lit(QUANTILE_SIZE)).alias("prices"),
        F.theta_sketch_agg("current_price", F.lit(DISTINCT_BITS)).alias("different"),
    ).select("coin_id", "n", "prices", "different", DAY_COLUMN)


def store_summaries(history: DataFrame, path: str) -> str:
    """Write the summaries of a whole history, by day."""
    daily_summaries(history).hint("rebalance", DAY_COLUMN).write.partitionBy(DAY_COLUMN).parquet(path)
    return path


def renew_summaries(spark: SparkSession, history_path: str, path: str, days: Sequence[dt.date]) -> None:
    """Summarise only ``days`` of a day-partitioned history anew, such as those that a load touched."""
    fresh = materialize(daily_summaries(read_days(spark, history_path, list(days)).drop(DAY_COLUMN)), "summaries")
    replace_days(fresh, path, list(days))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def rolling_summary(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Per asset and summarised day: count, different prices, median and 95th percentile of the last ``days`` calendar days."""
    number = F.datediff(F.col(DAY_COLUMN), F.lit("1970-01-01").cast("date"))
    # An asset's summaries are as many as the calendar has days.
    period = Window.partitionBy("coin_id").orderBy(number).rangeBetween(1 - days, 0)
    merged = summaries.select(
        "coin_id", DAY_COLUMN, F.sum("n").over(period).alias("n"), F.kll_merge_agg_double("prices", F.lit(QUANTILE_SIZE)).over(period).alias("prices"),
        F.theta_union_agg("different", F.lit(DISTINCT_BITS)).over(period).alias("different"),
    )
    quantile = lambda rank: F.kll_sketch_get_quantile_double("prices", F.lit(rank))
    return merged.select(
        "coin_id", DAY_COLUMN, "n", F.theta_sketch_estimate("different").cast("bigint").alias("distinct_prices"), quantile(0.5).alias("p50"), quantile(0.95).alias("p95")
    )
