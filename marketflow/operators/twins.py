"""Assets that are listed under two ids, found by their prices moving as one.

Comparing all pairs of a large market is out of reach.  Instead each asset's returns of a period are
reduced to bits: on which side of random planes they lie.  Series with a correlation of 0.9 agree in
86 % of the bits, unrelated ones in half.  Assets that agree in a whole band of bits meet.  Bands grow
longer with the number of assets, so that few unrelated ones meet, and their number grows so that at
least 98 % of the pairs at the limit do.  Most of the unrelated ones that still meet differ in many of
126 further bits; only the rest is compared exactly, with each asset's returns in one row.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.operators.history import DAY, daily_log_returns
from marketflow.sources.tables import materialize

# Python code of this module runs inside tasks; ship it by value so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Days of a period; one starts every half period, so assets with few common days still share one.
PERIOD = 30
MISSED = 0.02
#: Further bits by which assets that meet are judged: two numbers of 63.
SKETCH = 2, 63


def band_shape(assets: int, least: float) -> tuple[int, int]:
    """(number of bands, bits in each) for a market of this size and the correlation to be found."""
    bits = max(10, math.ceil(math.log2(max(assets, 2))) + 2)
    agree = (1 - math.acos(least) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log(1 - agree)), bits


def band_codes(returns: np.ndarray, bands: int, bits: int, seed: int = 12) -> np.ndarray:
    """The bands' bits as numbers, for each row of centred returns (0 where there is none)."""
    planes = np.random.default_rng(seed).normal(size=(returns.shape[1], bands * bits))
    sides = (returns @ planes > 0).reshape(len(returns), bands, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64))


def likely_pairs(returns: DataFrame, least: float) -> DataFrame:
    """(coin_a, coin_b) of assets whose returns agree in a band of some period and in most other bits of it."""
    bands, bits = band_shape(returns.select("coin_id").distinct().count(), least)
    number = F.datediff(F.col(DAY), F.lit("1970-01-01").cast("date"))
    half = F.floor(number / (PERIOD // 2))
    placed = returns.select("coin_id", "ret", number.alias("day"), F.explode(F.array(half - 1, half)).alias("period"))
    day = F.struct((F.col("day") - F.col("period") * (PERIOD // 2)).cast("int").alias("at"), "ret")
    # At most one return a day.
    series = placed.groupBy("coin_id", "period").agg(F.collect_list(day).alias("days")).where(F.size("days") >= PERIOD // 2)

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            rows = np.zeros((len(batch), PERIOD))
            for row, days in zip(rows, batch["days"], strict=True):
                at, ret = [x["at"] for x in days], np.array([x["ret"] for x in days])
                row[at] = ret - ret.mean()
            moves = np.abs(rows).max(1) > 1e-12
            found = band_codes(rows[moves], bands, bits)
            sketch = np.repeat(band_codes(rows[moves], *SKETCH, seed=13), bands, axis=0)
            yield pd.DataFrame({
                "coin_id": np.repeat(batch["coin_id"].to_numpy()[moves], bands), "period": np.repeat(batch["period"].to_numpy()[moves], bands),
                "band": np.tile(np.arange(bands), len(found)), "code": found.ravel(),
                "low": sketch[:, 0], "high": sketch[:, 1],
            })

    met = materialize(series.mapInPandas(codes, "coin_id string, period bigint, band int, code bigint, low bigint, high bigint"), "bands")
    one, two = (met.withColumnsRenamed({c: f"{c}_{s}" for c in ("coin_id", "low", "high")}) for s in "ab")
    differing = F.bit_count(F.col("low_a").bitwiseXOR(F.col("low_b"))) + F.bit_count(F.col("high_a").bitwiseXOR(F.col("high_b")))
    # Twice as many as pairs at the limit differ in on average.
    most = 2 * math.acos(least) / math.pi * math.prod(SKETCH)
    near = one.join(two, ["period", "band", "code"]).where((F.col("coin_id_a") < F.col("coin_id_b")) & (differing <= most))
    return near.select(F.col("coin_id_a").alias("coin_a"), F.col("coin_id_b").alias("coin_b")).distinct()


def twin_assets(history: DataFrame, least: float = 0.9, least_days: int = 30) -> DataFrame:
    """Pairs of assets whose daily log returns correlate by ``least`` or more over ``least_days`` common dates or more.

    Every pair returned is exact; a few pairs near the limit may be missed.  A constant factor
    between two assets' prices makes no difference.
    """
    returns = materialize(daily_log_returns(history), "returns")
    pairs = materialize(likely_pairs(returns, least), "likely_pairs")
    # One row per asset, as long as the calendar, so that no pair is shuffled day by day.
    series = materialize(returns.groupBy("coin_id").agg(F.map_from_entries(F.collect_list(F.struct(DAY, "ret"))).alias("days")), "series")
    side = lambda s: series.select(F.col("coin_id").alias(f"coin_{s}"), F.col("days").alias(f"days_{s}"))
    common = F.transform(F.map_entries("days_a"), lambda x: F.struct(x["value"].alias("ret_a"), F.try_element_at("days_b", x["key"]).alias("ret_b")))
    both = pairs.join(side("a"), "coin_a").join(side("b"), "coin_b").select("coin_a", "coin_b", F.inline(common)).where("ret_b IS NOT NULL")
    facts = both.groupBy("coin_a", "coin_b").agg(
        F.count(F.lit(1)).alias("common_days"), F.corr("ret_a", "ret_b").alias("correlation"),
        F.least(F.max("ret_a") - F.min("ret_a"), F.max("ret_b") - F.min("ret_b")).alias("spread"),
    )
    found = (F.col("common_days") >= least_days) & (F.col("spread") > 0) & ~F.isnan("correlation") & (F.col("correlation") >= least)
    return facts.where(found).select("coin_a", "coin_b", "common_days", "correlation")
