"""Merged daily summaries against the exact values of each period."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from marketflow.operators import summaries
from marketflow.plans import history_jobs
from marketflow.sources import tables


def check(found, history):
    prices = defaultdict(list)
    for r in history.select("coin_id", "ingestion_ts", "current_price").collect():
        if r.coin_id is not None and r.current_price is not None:
            prices[r.coin_id, r.ingestion_ts.date()].append(r.current_price)
    assert {(r.coin_id, r.ingestion_date) for r in found} == set(prices)
    for r in found:
        window = sorted(p for i in range(30) for p in prices.get((r.coin_id, r.ingestion_date - dt.timedelta(i)), ()))
        assert r.n == len(window) and abs(r.distinct_prices - len(set(window))) <= 0.05 * len(set(window))
        for value, rank in ((r.p50, 0.5), (r.p95, 0.95)):
            wanted, slack = -(-rank * len(window) // 1), max(1, 0.01 * len(window))
            assert bisect_left(window, value) + 1 - slack <= wanted <= bisect_right(window, value) + slack and value in window


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_every_window_lies_within_the_stated_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    check(history_jobs.rolling_30day_price_summary(spark, path).collect(), tables.read_table(spark, path, "market_history"))


def test_only_touched_days_are_renewed(spark, small_dir, tmp_path):
    history, path = str(tmp_path / "history"), str(tmp_path / "summaries")
    rows = tables.read_table(spark, small_dir, "market_history")
    tables.write_history(rows, history)
    summaries.store_summaries(rows, path)
    files = lambda: {f: f.stat().st_mtime_ns for f in (tmp_path / "summaries").rglob("*.parquet")}
    before, day = files(), dt.date(2024, 3, 1)
    tables.replace_days(tables.materialize(tables.read_days(spark, history, [day]).where("page_number = 1"), "days"), history, [day])
    summaries.renew_summaries(spark, history, path, [day])
    assert {f.parent.name for f, _ in before.items() ^ files().items()} == {"ingestion_date=2024-03-01"}
    check(summaries.rolling_summary(summaries.read_summaries(spark, path)).collect(), tables.read_history(spark, history))
