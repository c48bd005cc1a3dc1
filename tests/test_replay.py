"""Replaying bronze is repeatable, and a stopped load resumes to the same history."""

from pyspark.sql import functions as F

from marketflow.operators import bronze_audit, payload
from marketflow.plans import bronze_jobs, load_jobs
from marketflow.session import fresh_dir
from marketflow.sources import tables


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replay_twice_equals_once(spark, small_dir):
    bronze = tables.read_table(spark, small_dir, "bronze_envelopes")
    path = load_jobs.bootstrap_history(spark, small_dir)
    run = fresh_dir(spark, "replay")
    bronze_jobs.replay_into(spark, bronze, path, run)
    once = spark.createDataFrame(tables.read_history(spark, path).collect(), tables.read_history(spark, path).schema)
    bronze_jobs.replay_into(spark, bronze, path, run)
    _same(tables.read_history(spark, path), once)


def test_stopped_load_resumes_to_the_full_replay(spark, small_dir):
    bronze = tables.read_table(spark, small_dir, "bronze_envelopes")
    keys = sorted(r[0] for r in bronze.select("object_key").distinct().collect())
    first = keys[: len(keys) // 2]
    path = load_jobs.bootstrap_history(spark, small_dir)
    run = fresh_dir(spark, "resume")
    # The stop: only the first half of the batches reached the history.
    bronze_jobs.replay_into(spark, bronze.filter(F.col("object_key").isin(first)), path, run)
    status = bronze_audit.load_status(payload.typed_batches(bronze), tables.read_history(spark, path))
    status = spark.createDataFrame(status.collect(), status.schema)
    assert status.filter(F.col("status") == "pending").count() > 0
    todo = status.filter(F.col("status").isin("pending", "partial")).select("object_key")
    rows, _ = payload.accepted_batches(bronze.join(todo, "object_key", "left_semi"))
    load_jobs.load_into_history(spark, path, rows, f"{run}/quarantine")
    _same(tables.read_history(spark, path), bronze_jobs.replay_bronze_history(spark, small_dir))
