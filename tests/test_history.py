import datetime as dt

import pytest

from marketflow.plans import history_jobs as hj
from marketflow.schemas import SNAPSHOT_SCHEMA
from tests.oracle import assert_same_rows

CASES = [
    ("coin_first_last_seen", hj.COIN_FIRST_LAST_SEEN_SQL),
    ("symbol_name_history", hj.SYMBOL_NAME_HISTORY_SQL),
    ("page_coverage_per_run", hj.PAGE_COVERAGE_PER_RUN_SQL),
    ("day_over_day_price_change", hj.DAY_OVER_DAY_PRICE_CHANGE_SQL),
    ("daily_market_cap_rank", hj.DAILY_MARKET_CAP_RANK_SQL),
    ("top_volume_coins_daily", hj.TOP_VOLUME_COINS_DAILY_SQL),
    ("market_cap_share_daily", hj.MARKET_CAP_SHARE_DAILY_SQL),
    ("missing_snapshot_days", hj.MISSING_SNAPSHOT_DAYS_SQL),
    ("snapshot_change_feed", hj.SNAPSHOT_CHANGE_FEED_SQL),
    ("history_duplicate_audit", hj.HISTORY_DUPLICATE_AUDIT_SQL),
    ("stale_coins", hj.STALE_COINS_SQL),
    ("price_return_volatility", hj.PRICE_RETURN_VOLATILITY_SQL),
    ("price_correlation_daily_returns", hj.PRICE_CORRELATION_DAILY_RETURNS_SQL),
    ("rolling_7day_avg_price", hj.ROLLING_7DAY_AVG_PRICE_SQL),
    ("market_totals_per_run", hj.MARKET_TOTALS_PER_RUN_SQL),
    ("daily_price_ohlc", hj.DAILY_PRICE_OHLC_SQL),
    ("timestamp_text_roundtrip", hj.TIMESTAMP_TEXT_ROUNDTRIP_SQL),
    ("run_history_audit", hj.RUN_HISTORY_AUDIT_SQL),
    ("history_range", hj.HISTORY_RANGE_SQL),
    ("write_partitioned_history", hj.WRITE_PARTITIONED_HISTORY_SQL),
    ("market_breadth_daily", hj.MARKET_BREADTH_DAILY_SQL),
    ("latest_active_per_coin", hj.LATEST_ACTIVE_PER_COIN_SQL),
    ("intraday_volume_profile", hj.INTRADAY_VOLUME_PROFILE_SQL),
    ("shared_symbols", hj.SHARED_SYMBOLS_SQL),
    ("market_index_daily", hj.MARKET_INDEX_DAILY_SQL),
    ("max_drawdown_per_coin", hj.MAX_DRAWDOWN_PER_COIN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, sql):
    assert_same_rows(getattr(hj, name)(spark, sf_dir), sql, sf_dir)


# The odd tables repeat keys on one page with different values; the queries that may keep
# either copy of such a tie are compared on the regular tables only.
TIE_FREE = [c for c in CASES if c[0] not in (
    "symbol_name_history", "snapshot_change_feed", "market_totals_per_run", "latest_active_per_coin")]


@pytest.mark.parametrize("name,sql", TIE_FREE, ids=[c[0] for c in TIE_FREE])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(hj, name)(spark, odd_dir), sql, odd_dir)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_change_feed_with_split_hot_keys(spark, small_dir):
    # A tiny hot threshold sends every asset through the range-splitting path.
    from marketflow.operators import history as ops
    from marketflow.sources import tables

    h = tables.read_table(spark, small_dir, "market_history")
    _same(ops.change_feed(h, hot_rows=20), ops.change_feed(h))


def test_change_feed_of_a_busy_asset_over_a_long_time(spark):
    from marketflow.operators import history as ops

    # Made-up snapshots over ten thousand years: as many microseconds times rows as a busy asset has in months.
    rows = [("a", "s", "n", float(i), 1.0, 1.0, 1, dt.datetime(1 + 100 * i, 1, 1), "markets_api") for i in range(99)]
    found = ops.change_feed(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), hot_rows=50).collect()
    assert sorted((r.current_price, r.prev_price) for r in found) == [(float(i), i - 1.0) for i in range(1, 99)]


def test_symbol_versions_with_split_hot_keys(spark, small_dir):
    from marketflow.operators import history as ops
    from marketflow.sources import tables

    h = tables.read_table(spark, small_dir, "market_history")
    _same(ops.symbol_name_versions(h, hot_rows=20), ops.symbol_name_versions(h))
