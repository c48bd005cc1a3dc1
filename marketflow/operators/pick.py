"""Choose one row per group by an ordering, with map-side combining.

``max(struct(order..., payload...))`` keeps a whole row per group in a
single aggregate.  Unlike a window over the group it combines partially
before the shuffle, so a group holding a large share of all rows never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.sources.tables import materialize


def greatest_first(c: str) -> Column:
    """Order field: larger values win, nulls lose."""
    return F.col(c)


def least_first_nulls_last(c: str) -> Column:
    """Order field for a numeric column: smaller values win, nulls lose."""
    return -F.col(c)


def pick_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """One row per ``keys`` group: the row that is greatest by ``order``.

    ``order`` is a list of expressions compared left to right, larger first;
    use :func:`least_first_nulls_last` to prefer small values.  Rows still
    tied may be returned either way.  Null keys form one group.
    """
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    payload = [F.col(c).alias(c) for c in columns if c not in keys]
    best = F.max(F.struct(*order_fields, *payload)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in columns])


def latest_per_key(
    df: DataFrame,
    key: str = "coin_id",
    ts: str = "ingestion_ts",
    tiebreak: Sequence[str] = ("page_number",),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Newest row per key; ties on ``ts`` go to the lowest ``tiebreak`` values, nulls last.

    The newest time of each key comes first, from a hash aggregate over two columns.  It is stored,
    so the join that finds the rows of that time knows its size and broadcasts it only if small; just
    the few rows found are then compared whole.
    """
    newest = materialize(df.groupBy(F.col(key).alias("_key")).agg(F.max(ts).alias("_newest")), "newest_times")
    rows = df.join(newest, F.col(key).eqNullSafe(F.col("_key")) & F.col(ts).eqNullSafe(F.col("_newest")), "left_semi")
    order = [greatest_first(ts)] + [least_first_nulls_last(t) for t in tiebreak]
    return pick_row(rows, [key], order, list(columns or df.columns))


def lowest_page_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("coin_id", "ingestion_ts"),
    page: str = "page_number",
) -> DataFrame:
    """One row per key, the copy with the lowest page (nulls last); remaining ties either way."""
    return pick_row(df, list(keys), [least_first_nulls_last(page)], df.columns)
