"""Round trips and merge properties."""

import datetime as dt
import json

from pyspark.sql import functions as F

from marketflow.functions.jsontext import payload_text
from marketflow.functions.timefmt import iso_text
from marketflow.operators import merge, payload
from marketflow.sources import tables


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_typing_an_enveloped_stage_gives_it_back(spark, small_dir):
    stage = tables.read_table(spark, small_dir, "market_stage")
    obj = F.struct(
        F.col("coin_id").alias("id"), "symbol", "name", "current_price", "market_cap", "total_volume"
    )
    env = stage.groupBy("page_number", "ingestion_ts", "source").agg(payload_text(F.collect_list(obj)).alias("data"))
    env = env.select(
        F.concat(F.lit("batch="), iso_text("ingestion_ts")).alias("object_key"), "page_number",
        iso_text("ingestion_ts").alias("ingestion_ts"), "source", "data",
    )
    rows, rejected = payload.accepted_batches(env)
    assert rejected.count() == 0
    # Compared as collected rows: both sides read the same scan, which exceptAll cannot plan.
    _same(spark.createDataFrame(rows.collect(), rows.schema), tables.snapshot_frame(stage))
    sample = json.loads(env.first().data)
    assert set(sample[0]) == {"id", "symbol", "name", "current_price", "market_cap", "total_volume"}


def test_loads_with_disjoint_keys_commute(spark, small_dir):
    history = tables.read_table(spark, small_dir, "market_history")
    kept = merge.dedupe_first_page(tables.read_table(spark, small_dir, "market_stage"))
    a = kept.filter(F.hash("coin_id") % 2 == 0)
    b = kept.filter(F.hash("coin_id") % 2 != 0)
    _same(merge.upsert(merge.upsert(history, a), b), merge.upsert(merge.upsert(history, b), a))
    _same(merge.upsert(merge.upsert(history, a), b), merge.upsert(history, kept))
