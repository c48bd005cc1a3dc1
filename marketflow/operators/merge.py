"""Keyed merge of typed stage rows into the history, and audits of a load.

The history's key is ``(coin_id, ingestion_ts)``.  A matched key takes all
seven non-key values of its stage row (nulls included) on every history row
that holds the key; unmatched stage keys are inserted once; nothing is
deleted.  Without a table format, the merge is a left join for the matched
side plus a left anti join for the inserts.  Rows with a null ``coin_id``
never match, so they bypass the joins instead of piling up in the one task
a null join key would hash to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.timefmt import calendar_date
from marketflow.operators.history import duplicate_keys_audit
from marketflow.operators.pick import lowest_page_per_key
from marketflow.schemas import KEY_COLUMNS, SNAPSHOT_COLUMNS, VALUE_COLUMNS
from marketflow.sources.tables import touched_days, with_day


def null_key_rows(stage: DataFrame) -> DataFrame:
    """Stage rows with a null ``coin_id``: a merge would insert them again on every replay."""
    return stage.filter(F.col("coin_id").isNull()).select(*SNAPSHOT_COLUMNS)


def dedupe_first_page(stage: DataFrame) -> DataFrame:
    """One stage row per non-null key, the copy from the lowest page."""
    return lowest_page_per_key(stage.filter(F.col("coin_id").isNotNull()), KEY_COLUMNS).select(*SNAPSHOT_COLUMNS)


def duplicate_stage_keys(stage: DataFrame) -> DataFrame:
    """Non-null keys with two or more stage rows, their pages and whether the values agree."""
    audit = duplicate_keys_audit(
        stage.filter(F.col("coin_id").isNotNull()), KEY_COLUMNS,
        ["symbol", "name", "current_price", "market_cap", "total_volume"],
    )
    return audit.withColumnRenamed("identical", "same_values")


def on_days(days: list[dt.date]) -> Column:
    """Whether a row's snapshot time is on one of the days; the span they cover also reaches the scan's statistics."""
    if not days:
        return F.lit(False)
    start, end = (F.lit(day).cast("timestamp_ntz") for day in (min(days), max(days) + dt.timedelta(1)))
    time = F.col("ingestion_ts")
    return (time >= start) & (time < end) & calendar_date("ingestion_ts").isin(sorted(days))


def matched_history(history: DataFrame, keys: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """History rows whose key is among ``keys``.

    A key can only match on its own day, so just the history of the keys' days takes part in the
    join.  ``days`` are worked out from ``keys`` if not given: one per calendar day.
    """
    if days is None:
        days = touched_days(with_day(keys))
    known = history.filter(F.col("coin_id").isNotNull() & on_days(days))
    return known.join(keys.select(*KEY_COLUMNS), KEY_COLUMNS, "left_semi")


def _history_keys(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Row count per key, for the history rows holding one of ``keys``."""
    return matched_history(history, keys).groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("history_rows"))


def upsert(history: DataFrame, source: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """Merge ``source`` into ``history`` by plain key equality and return the merged rows.

    ``source`` should hold one row per non-null key (see :func:`dedupe_first_page`);
    its null-key rows never match and are appended as they are.  History rows of days
    without source rows pass through unjoined; ``days`` are those of ``source``, if known.
    """
    hist = history.select(*SNAPSHOT_COLUMNS)
    src = source.select(*SNAPSHOT_COLUMNS)
    if days is None:
        days = touched_days(with_day(src.filter(F.col("coin_id").isNotNull())))
    # Rows without a time are on no day and pass through.
    touched = F.coalesce(F.col("coin_id").isNotNull() & on_days(days), F.lit(False))
    hist_known, hist_rest = hist.filter(touched), hist.filter(~touched)
    src_null = src.filter(F.col("coin_id").isNull())
    src_known = src.filter(F.col("coin_id").isNotNull())
    incoming = src_known.select(*KEY_COLUMNS, *[F.col(c).alias(f"_s_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_m"))
    joined = hist_known.join(incoming, KEY_COLUMNS, "left")
    updated = joined.select(
        *KEY_COLUMNS,
        *[F.when(F.col("_m"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS],
    ).select(*SNAPSHOT_COLUMNS)
    # Keys already present are found from the history side, so the anti join runs against that small set.
    present = matched_history(hist_known, src_known, days).select(*KEY_COLUMNS).distinct()
    inserted = src_known.join(present, KEY_COLUMNS, "left_anti")
    return updated.unionByName(hist_rest).unionByName(inserted.select(*SNAPSHOT_COLUMNS)).unionByName(src_null)


def matched_rows(history: DataFrame, stage: DataFrame) -> DataFrame:
    """Kept stage rows whose key is in the history, with the number of history rows per key."""
    kept = dedupe_first_page(stage)
    return kept.join(_history_keys(history, kept), KEY_COLUMNS).select(*SNAPSHOT_COLUMNS, "history_rows")


def inserted_rows(history: DataFrame, stage: DataFrame) -> DataFrame:
    """Kept stage rows whose key is new to the history."""
    kept = dedupe_first_page(stage)
    present = matched_history(history, kept).select(*KEY_COLUMNS).distinct()
    return kept.join(present, KEY_COLUMNS, "left_anti").select(*SNAPSHOT_COLUMNS)


def _differs(a: str, b: str):
    return ~F.col(a).eqNullSafe(F.col(b))


def batch_change_summary(history: DataFrame, stage: DataFrame) -> DataFrame:
    """Per stage batch: rows rejected, dropped as duplicates, inserted, updated with changes, unchanged."""
    per_batch = stage.groupBy("ingestion_ts").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("coin_id").isNull(), 1)).alias("rejected"),
        F.count(F.when(F.col("coin_id").isNotNull(), 1)).alias("_known"),
    )
    kept = dedupe_first_page(stage)
    old = matched_history(history, kept).select(*KEY_COLUMNS, *[F.col(c).alias(f"_h_{c}") for c in VALUE_COLUMNS])
    any_diff = F.max(F.greatest(*[_differs(c, f"_h_{c}").cast("int") for c in VALUE_COLUMNS]))
    compared = kept.join(old, KEY_COLUMNS, "left").groupBy(*KEY_COLUMNS).agg(
        F.max(F.col("_h_source").isNotNull().cast("int")).alias("_matched"),
        any_diff.alias("_diff"),
    )
    outcome = compared.groupBy("ingestion_ts").agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count(F.when(F.col("_matched") == 0, 1)).alias("inserted"),
        F.count(F.when((F.col("_matched") == 1) & (F.col("_diff") == 1), 1)).alias("updated"),
        F.count(F.when((F.col("_matched") == 1) & (F.col("_diff") == 0), 1)).alias("unchanged"),
    )
    out = per_batch.join(outcome, "ingestion_ts", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "ingestion_ts", "row_count", "rejected",
        (F.col("_known") - F.coalesce("_kept", z)).alias("duplicates"),
        F.coalesce("inserted", z).alias("inserted"),
        F.coalesce("updated", z).alias("updated"),
        F.coalesce("unchanged", z).alias("unchanged"),
    )


def _as_text(c: str):
    return F.col(c).cast("string")


def stage_corrections(history: DataFrame, stage: DataFrame) -> DataFrame:
    """Per matched key and changed column, each distinct old history value with the new stage value, as text."""
    kept = dedupe_first_page(stage)
    old = matched_history(history, kept).select(*KEY_COLUMNS, *[F.col(c).alias(f"_h_{c}") for c in VALUE_COLUMNS])
    pairs = kept.join(old, KEY_COLUMNS)
    cells = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            _as_text(f"_h_{c}").alias("old_value"),
            _as_text(c).alias("new_value"),
            _differs(c, f"_h_{c}").alias("changed"),
        )
        for c in VALUE_COLUMNS
    ]))
    diffs = pairs.select(*KEY_COLUMNS, cells.alias("cell")).filter("cell.changed")
    return diffs.select(*KEY_COLUMNS, "cell.column_name", "cell.old_value", "cell.new_value").distinct()
