"""Audits of landed bronze batches: lateness, agreement with the history, load status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.jsontext import array_length
from marketflow.functions.timefmt import epoch_micros, parse_iso
from marketflow.operators.history import market_rows
from marketflow.operators.merge import matched_history
from marketflow.operators.payload import BATCH, distinct_envelopes
from marketflow.operators.sequence import sum_before


def batches(bronze: DataFrame) -> DataFrame:
    """One row per batch: its snapshot time (parsed) and first landing time."""
    return bronze.groupBy(BATCH).agg(
        F.min(parse_iso("ingestion_ts")).alias("ingestion_ts"), F.min("landed_ts").alias("landed_ts")
    )


def late_batches(bronze: DataFrame) -> DataFrame:
    """Batches that landed after a batch with a later snapshot time had landed, with how many did.

    No pairs are formed.  Two snapshot times, as binary numbers, agree down to some bit, where the
    later one has a 1 and the earlier a 0.  So each batch is entered once per bit under the bits above
    it, and a batch with a 0 counts those with a 1 that landed before it; every pair meets once.
    """
    b = batches(bronze)
    first, last = b.agg(F.min(epoch_micros("ingestion_ts"))).scalar(), b.agg(F.max(epoch_micros("ingestion_ts"))).scalar()
    time, bits = epoch_micros("ingestion_ts") - first, F.length(F.bin(last - first))
    entries = b.select(BATCH, "landed_ts", time.alias("_time"), F.explode(F.sequence(F.lit(0), bits - 1)).alias("_bit"))
    entries = entries.select(
        BATCH, "landed_ts", "_bit", F.expr("shiftright(_time, _bit + 1)").alias("_above"), F.expr("shiftright(_time, _bit) & 1").alias("_one")
    )
    counted = sum_before(entries, ["_bit", "_above"], "landed_ts", "_one", "_before").filter("_one = 0 and _before > 0")
    newer = counted.groupBy(BATCH).agg(F.sum("_before").alias("newer_landed_before"))
    delay = F.floor((epoch_micros("landed_ts") - epoch_micros("ingestion_ts")) / 1_000_000).cast("bigint")
    return b.join(newer, BATCH).select(BATCH, "ingestion_ts", "landed_ts", delay.alias("delay_seconds"), "newer_landed_before")


def reconciliation(bronze: DataFrame, history: DataFrame) -> DataFrame:
    """Per batch: pages, pages that are not arrays, asset objects, and market rows at the same time."""
    env = distinct_envelopes(bronze).withColumn("_n", array_length("data"))
    per_batch = env.groupBy(BATCH).agg(
        F.min(parse_iso("ingestion_ts")).alias("ingestion_ts"),
        F.count_distinct("page_number").alias("pages"),
        F.count(F.when(F.col("_n").isNull(), 1)).alias("bad_pages"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("bronze_assets"),
    )
    rows = market_rows(history).groupBy("ingestion_ts").agg(F.count(F.lit(1)).alias("_rows"))
    out = per_batch.join(rows, "ingestion_ts", "left").withColumn("history_rows", F.coalesce("_rows", F.lit(0)).cast("bigint"))
    status = (
        F.when(F.col("history_rows") == 0, F.lit("missing"))
        .when(F.col("history_rows") == F.col("bronze_assets"), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return out.select(BATCH, "ingestion_ts", "pages", "bad_pages", "bronze_assets", "history_rows", status.alias("status"))


def load_status(typed: DataFrame, history: DataFrame) -> DataFrame:
    """Per batch: accepted or not, its keys, how many the history holds, and whether to (re)load it.

    ``typed`` is the table of :func:`marketflow.operators.payload.typed_batches`.
    """
    times = typed.groupBy(BATCH).agg(F.min("ingestion_ts").alias("ingestion_ts"), F.max(F.col("defect").isNotNull()).alias("_rejected"))
    keys = typed.filter(F.col("coin_id").isNotNull()).select(BATCH, "coin_id", "ingestion_ts").distinct()
    known = matched_history(history, keys).select("coin_id", "ingestion_ts").distinct().withColumn("_in", F.lit(1))
    counts = keys.join(known, ["coin_id", "ingestion_ts"], "left").groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("_keys"), F.count("_in").alias("_loaded")
    )
    out = times.join(counts, BATCH, "left")
    accepted = ~F.col("_rejected")
    batch_keys = F.when(accepted, F.coalesce("_keys", F.lit(0))).cast("bigint")
    loaded_keys = F.when(accepted, F.coalesce("_loaded", F.lit(0))).cast("bigint")
    out = out.select(BATCH, "ingestion_ts", accepted.alias("accepted"), batch_keys.alias("batch_keys"), loaded_keys.alias("loaded_keys"))
    status = (
        F.when(~F.col("accepted"), F.lit("rejected"))
        .when(F.col("batch_keys") == 0, F.lit("empty"))
        .when(F.col("loaded_keys") == F.col("batch_keys"), F.lit("loaded"))
        .when(F.col("loaded_keys") == 0, F.lit("pending"))
        .otherwise(F.lit("partial"))
    )
    return out.withColumn("status", status)
