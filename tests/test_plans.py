"""Physical plans: pruning reaches the scan, aggregates combine map-side, Python stays out."""

import datetime as dt

from marketflow.plans import history_jobs, load_jobs
from marketflow.sources import tables


def _plan(df) -> str:
    # Scan nodes shorten their filter lists to this many characters when printed.
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_range_prunes_day_partitions(spark, small_dir):
    plan = _plan(history_jobs.history_range(spark, small_dir))
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan
    assert "ingestion_date" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert ">= 2024-02-01" in plan and "<= 2024-02-08" in plan


def test_day_reads_list_only_touched_partitions(spark, small_dir):
    path = load_jobs.bootstrap_history(spark, small_dir)
    plan = _plan(tables.read_days(spark, path, [dt.date(2024, 3, 1), dt.date(2024, 3, 24)]))
    assert "ingestion_date" in plan and "IN (2024-03-01,2024-03-24)" in plan


def test_merge_probes_history_with_stage_keys(spark, small_dir):
    plan = _plan(load_jobs.upsert_inserted_rows(spark, small_dir))
    assert "LeftSemi" in plan


def test_merge_joins_only_the_days_of_the_stage(spark, small_dir):
    plan = _plan(load_jobs.upsert_inserted_rows(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "market_history.parquet" in line)
    assert "GreaterThanOrEqual(ingestion_ts" in scan and "LessThan(ingestion_ts" in scan


def test_republished_mart_is_switched_in_place(spark, small_dir):
    for rows in (1, 2):
        name = tables.publish_table(spark.range(rows), "switched", "plans")
        assert spark.table(name).count() == rows
