"""Assets with two ids: recall against all pairs, on made-up prices."""

import datetime as dt

import numpy as np

from marketflow.operators.twins import band_shape, likely_pairs, twin_assets


def test_recall_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    days, moves = 80, {}
    for i in range(60):
        moves[f"a{i}"] = rng.normal(size=days) * 0.05
        # Copies with more and more moves of their own, some listed late.
        moves[f"b{i}"] = moves[f"a{i}"] + rng.normal(size=days) * 0.05 * i / 100
    moves["flat"] = moves["flat-too"] = np.zeros(days)
    first = {name: int(name[1:]) % 45 if name[0] == "b" else 0 for name in moves}
    prices = {name: np.exp(np.cumsum(x)) * (7 if name[0] == "b" else 1) for name, x in moves.items()}
    start = dt.datetime(2024, 1, 1, 12)
    rows = [(name, float(p), start + dt.timedelta(i)) for name, series in prices.items() for i, p in enumerate(series) if i >= first[name]]
    found = {(r.coin_a, r.coin_b): r for r in twin_assets(spark.createDataFrame(rows, "coin_id string, current_price double, ingestion_ts timestamp_ntz")).collect()}
    wanted = {}
    names = sorted(set(moves) - {"flat", "flat-too"})
    for a in names:
        for b in names:
            common = max(first[a], first[b]) + 1
            if a < b and days - common >= 30 and (c := np.corrcoef(moves[a][common:], moves[b][common:])[0, 1]) >= 0.9:
                wanted[a, b] = days - common, c
    assert set(found) <= set(wanted) and len(found) >= 0.9 * len(wanted) > 25
    assert all(r.common_days == wanted[pair][0] and abs(r.correlation - wanted[pair][1]) < 1e-9 for pair, r in found.items())


def test_bands_grow_with_the_market():
    (few, short), (many, long) = band_shape(100, 0.9), band_shape(1_000_000, 0.9)
    assert long > short and many > few and 1_000_000 / 2**long < 1


def test_few_unrelated_assets_are_compared(spark):
    # Made-up returns of assets that have nothing to do with each other.
    assets, days = 500, 60
    moves = np.random.default_rng(4).normal(size=(assets, days)) * 0.05
    rows = [(f"a{i}", dt.date(2024, 1, 1) + dt.timedelta(day), float(x)) for i, series in enumerate(moves) for day, x in enumerate(series)]
    assert likely_pairs(spark.createDataFrame(rows, "coin_id string, ingestion_date date, ret double"), 0.9).count() < 5 * assets
