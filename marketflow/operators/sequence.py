"""Ordered per-key operations that stay balanced when one key is hot.

A window partitioned by asset sends each asset to one task; the flagship
asset alone holds a large share of all snapshots.  These operators first
cut every hot key into consecutive ranges of its ordering column, each
holding about ``hot_rows`` rows, so that no window group exceeds one task's
share:

1. per key, count the rows and take the least and greatest ordering value
   (partial aggregation, one row per key);
2. a key with more than ``hot_rows`` rows is cut into equal-width ranges of
   its ordering column, ``count / hot_rows`` of them; other keys keep one;
3. windows then run per ``(key, _part)``.  What crosses a range boundary (the
   running offset of a row number, the row before a range's first row) comes
   from a per-range summary with one row per ``(key, _part)``.

Everything stays in one lazy plan: no result is collected to decide the
ranges, and the joins with the per-key and per-range summaries are left to
adaptive execution (broadcast when small, skew-split otherwise).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.functions.timefmt import epoch_micros
from marketflow.operators.pick import pick_row

# Rows above which one key is split into several ranges.
DEFAULT_HOT_ROWS = 2_000_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on null-safe equality of ``keys``; the right side's copies of the keys are dropped."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    out = left.join(renamed, cond, "left")
    return out.drop(*[f"_r_{k}" for k in keys])


def _ordering_number(df: DataFrame, order_col: str) -> Column:
    dtype = df.schema[order_col].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return epoch_micros(order_col)
    if isinstance(dtype, T.DateType):
        return F.datediff(F.col(order_col), F.lit("1970-01-01").cast("date"))
    return F.col(order_col).cast("double")


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    ascending: bool = True,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add ``_part``: 0 for ordinary keys, the range number within a hot key.

    Ranges follow the ordering direction, so range 0 holds a key's first rows,
    and rows equal in ``order_col`` always share a range.  Some ranges of a
    key may be empty when its rows bunch in time; the operators below skip
    empty ranges.
    """
    hot_rows = hot_rows or DEFAULT_HOT_ROWS
    keys = list(keys)
    number = _ordering_number(df, order_col)
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(number).alias("_lo"), F.max(number).alias("_hi")
    )
    # In double precision: months of microseconds times millions of rows exceed a long.
    width = F.when(F.col("_n") > hot_rows, (F.col("_hi") - F.col("_lo") + 1) * F.lit(float(hot_rows)) / F.col("_n"))
    stats = stats.select(*keys, "_lo", "_hi", width.alias("_w"))
    tagged = _null_safe_join(df.withColumn("_ord", number), stats, keys)
    offset = (F.col("_ord") - F.col("_lo")) if ascending else (F.col("_hi") - F.col("_ord"))
    part = F.when(F.col("_w").isNull(), F.lit(0)).otherwise(F.floor(offset / F.col("_w"))).cast("int")
    return tagged.withColumn("_part", part).drop("_ord", "_lo", "_hi", "_w")


def _order_expr(order_col: str, ascending: bool) -> Column:
    return F.col(order_col).asc_nulls_first() if ascending else F.col(order_col).desc_nulls_last()


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    ascending: bool = True,
    out: str = "rn",
    hot_rows: int | None = None,
) -> DataFrame:
    """``row_number()`` within ``keys`` by ``order_col``, computed range by range.

    Equals ``row_number().over(partitionBy(keys).orderBy(order_col))``; rows
    tied in ``order_col`` get consecutive numbers in any order.
    """
    keys = list(keys)
    tagged = split_hot_keys(df, keys, order_col, ascending, hot_rows)
    w = Window.partitionBy(*keys, "_part").orderBy(_order_expr(order_col, ascending))
    local = tagged.withColumn("_local", F.row_number().over(w))
    sizes = tagged.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = _null_safe_join(local, offsets, keys + ["_part"])
    return joined.withColumn(out, F.col("_local") + F.col("_offset")).drop("_local", "_offset", "_part")


def sum_before(
    df: DataFrame, keys: Sequence[str], order_col: str, value: str, out: str, hot_rows: int | None = None
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows with a strictly smaller ``order_col``, 0 if there is none."""
    keys = list(keys)
    tagged = split_hot_keys(df, keys, order_col, hot_rows=hot_rows)
    below = Window.partitionBy(*keys, "_part").orderBy("_order").rangeBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_order", _ordering_number(df, order_col)).withColumn("_local", F.coalesce(F.sum(value).over(below), F.lit(0)))
    sums = tagged.groupBy(*keys, "_part").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    joined = _null_safe_join(local, offsets, keys + ["_part"])
    return joined.withColumn(out, F.col("_local") + F.col("_offset")).drop("_local", "_offset", "_order", "_part")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    ascending: bool = True,
    prefix: str = "prev_",
    hot_rows: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each column: its value on the key's previous row.

    "Previous" follows ``order_col`` in the given direction, so
    ``ascending=False`` yields the next row instead.  Also adds
    ``has_previous``.  ``order_col`` should be unique within a key; among
    tied rows the previous one is arbitrary.
    """
    keys = list(keys)
    columns = list(columns)
    tagged = split_hot_keys(df, keys, order_col, ascending, hot_rows)
    w = Window.partitionBy(*keys, "_part").orderBy(_order_expr(order_col, ascending))
    cur = tagged.withColumn("_first_in_part", F.row_number().over(w) == 1)
    for c in columns:
        cur = cur.withColumn(f"_lag_{c}", F.lag(c).over(w))
    # Last row of each range: the boundary value for the next non-empty range of the key.
    carry = [order_col] + [c for c in columns if c != order_col]
    order = F.col(order_col) if ascending else -_ordering_number(df, order_col)
    last = pick_row(tagged, keys + ["_part"], [order], keys + ["_part"] + carry)
    wp = Window.partitionBy(*keys).orderBy("_part")
    boundary = last.select(
        *keys, "_part",
        (F.lag(F.lit(1)).over(wp).isNotNull()).alias("_b_has"),
        *[F.lag(c).over(wp).alias(f"_b_{c}") for c in columns],
    )
    joined = _null_safe_join(cur, boundary, keys + ["_part"])
    first = F.col("_first_in_part")
    out = joined.withColumn("has_previous", F.when(first, F.coalesce(F.col("_b_has"), F.lit(False))).otherwise(F.lit(True)))
    for c in columns:
        out = out.withColumn(f"{prefix}{c}", F.when(first, F.col(f"_b_{c}")).otherwise(F.col(f"_lag_{c}")))
    drop = ["_first_in_part", "_part", "_b_has"] + [f"_lag_{c}" for c in columns] + [f"_b_{c}" for c in columns]
    return out.drop(*drop)


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: str,
    out: str,
    order: Sequence[Column] = (),
    hot_rows: int | None = None,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the key up to the row, the row's own included.

    ``order`` ranks rows that are equal in ``order_col``.  A range without a value passes on what
    came before it, so one summary row per range is enough to stitch the ranges together.
    """
    keys = list(keys)
    tagged = split_hot_keys(df, keys, order_col, hot_rows=hot_rows)
    w = Window.partitionBy(*keys, "_part").orderBy(_order_expr(order_col, True), *order).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn(out, F.last(value, ignorenulls=True).over(w))
    # The range's last value: the greatest by time, then by rank within it.
    valued = tagged.filter(F.col(value).isNotNull())
    at_end = Window.partitionBy(*keys, "_part", order_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    latest = valued.groupBy(*keys, "_part").agg(F.max(order_col).alias("_latest"))
    ends = _null_safe_join(valued, latest, keys + ["_part"]).filter(F.col(order_col) == F.col("_latest"))
    if order:
        ends = ends.withColumn(value, F.last(value).over(at_end))
    ends = ends.groupBy(*keys, "_part").agg(F.any_value(value).alias("_end"))
    parts = tagged.select(*keys, "_part").distinct()
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    brought = _null_safe_join(parts, ends, keys + ["_part"]).select(*keys, "_part", F.last("_end", ignorenulls=True).over(before).alias("_brought"))
    joined = _null_safe_join(local, brought, keys + ["_part"])
    return joined.withColumn(out, F.coalesce(out, "_brought")).drop("_brought", "_part")
