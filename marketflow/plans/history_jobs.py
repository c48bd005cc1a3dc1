"""Jobs over the snapshot history (and the scheduler's run log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import history as ops
from marketflow.operators import summaries
from marketflow.sources import tables
from marketflow.session import fresh_dir

# Time range scanned by history_range: start inclusive, end exclusive.
RANGE_START = "2024-02-01 00:00:00"
RANGE_END = "2024-02-08 00:00:00"
# Scheduler runs audited: those started before the stage backlog.
AUDIT_BEFORE = "2024-03-25 00:00:00"
# An asset counts as active when seen in this many latest market runs.
ACTIVE_RUNS = 24


def _history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.read_table(spark, sf_dir, "market_history")


def coin_first_last_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.first_last_seen(_history(spark, sf_dir))


def symbol_name_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.symbol_name_versions(_history(spark, sf_dir))


def page_coverage_per_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.page_coverage(_history(spark, sf_dir))


def day_over_day_price_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.day_over_day(_history(spark, sf_dir))


def daily_market_cap_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.market_cap_rank(_history(spark, sf_dir))


def top_volume_coins_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.top_volume(_history(spark, sf_dir), 10)


def market_cap_share_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.market_cap_share(_history(spark, sf_dir))


def missing_snapshot_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.missing_days(_history(spark, sf_dir))


def snapshot_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.change_feed(_history(spark, sf_dir))


def history_duplicate_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.duplicate_keys_audit(_history(spark, sf_dir))


def stale_coins(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.stale_assets(_history(spark, sf_dir))


def price_return_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.return_volatility(_history(spark, sf_dir))


def rolling_7day_avg_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.rolling_average(_history(spark, sf_dir), 7)


def market_totals_per_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.market_totals(_history(spark, sf_dir))


def daily_price_ohlc(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.price_ohlc(_history(spark, sf_dir))


def approx_distinct_coins_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.approx_distinct_per_day(_history(spark, sf_dir))


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.approx_quantiles(_history(spark, sf_dir))


def price_correlation_daily_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.return_correlations(_history(spark, sf_dir), 50)


def timestamp_text_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.timestamp_roundtrip(_history(spark, sf_dir))


def run_history_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    runs = tables.read_table(spark, sf_dir, "dag_runs")
    return ops.run_audit(runs, _history(spark, sf_dir), AUDIT_BEFORE)


def rolling_30day_price_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store daily price summaries of the history and merge them into one of the last 30 days for every asset and day."""
    path = summaries.store_summaries(_history(spark, sf_dir), f"{fresh_dir(spark, 'summaries')}/daily")
    return summaries.rolling_summary(summaries.read_summaries(spark, path), days=30)


def market_breadth_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.market_breadth(_history(spark, sf_dir))


def latest_active_per_coin(spark: SparkSession, sf_dir: str, runs: int = ACTIVE_RUNS) -> DataFrame:
    return ops.active_latest(_history(spark, sf_dir), runs)


def write_partitioned_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the history partitioned by day under the work root and count rows per partition read back."""
    path = tables.write_history(_history(spark, sf_dir), fresh_dir(spark, "history"))
    back = tables.read_history(spark, path, keep_day=True)
    return back.groupBy(tables.DAY_COLUMN).agg(F.count(F.lit(1)).alias("row_count"))


def history_range(spark: SparkSession, sf_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Store the history by day, then scan only the days of ``[start, end)``."""
    path = tables.write_history(_history(spark, sf_dir), fresh_dir(spark, "history"))
    return tables.read_history(spark, path, start, end)


def intraday_volume_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.volume_profile(_history(spark, sf_dir))


def shared_symbols(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.shared_symbols(_history(spark, sf_dir))


def market_index_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.market_index(_history(spark, sf_dir))


def max_drawdown_per_coin(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.max_drawdown(_history(spark, sf_dir))


# ---- reference SQL (DuckDB) over the input tables ---------------------------

COIN_FIRST_LAST_SEEN_SQL = """
SELECT coin_id, min(ingestion_ts) AS first_seen, max(ingestion_ts) AS last_seen, count(*) AS snapshots,
       count(DISTINCT CAST(ingestion_ts AS DATE)) AS days, list_sort(list(DISTINCT source)) AS sources
FROM market_history WHERE coin_id IS NOT NULL GROUP BY coin_id
"""

SYMBOL_NAME_HISTORY_SQL = """
WITH r AS (
  SELECT coin_id, ingestion_ts, page_number,
         lower(trim(nfc_normalize(symbol))) AS symbol, trim(nfc_normalize(name)) AS name
  FROM market_history WHERE coin_id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY coin_id, ingestion_ts
                                                    ORDER BY page_number ASC NULLS LAST) AS k FROM r) WHERE k = 1),
flag AS (SELECT *, lag(symbol) OVER w AS ps, lag(name) OVER w AS pn, row_number() OVER w AS i
         FROM one WINDOW w AS (PARTITION BY coin_id ORDER BY ingestion_ts)),
starts AS (SELECT coin_id, symbol, name, ingestion_ts AS valid_from FROM flag
           WHERE i = 1 OR symbol <> ps OR name <> pn)
SELECT coin_id, symbol, name, valid_from,
       lead(valid_from) OVER (PARTITION BY coin_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY coin_id ORDER BY valid_from) IS NULL AS is_current
FROM starts
"""

PAGE_COVERAGE_PER_RUN_SQL = """
WITH m AS (SELECT * FROM market_history WHERE source <> 'ticker_poll'),
c AS (SELECT ingestion_ts, count(*) AS distinct_coins, count(*) FILTER (WHERE n >= 2) AS repeated_keys
      FROM (SELECT ingestion_ts, coin_id, count(*) AS n FROM m WHERE coin_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
r AS (SELECT ingestion_ts, count(DISTINCT page_number) AS pages, count(*) AS row_count,
             count(*) FILTER (WHERE coin_id IS NULL) AS null_ids, min(page_number) AS min_page,
             max(page_number) AS max_page FROM m GROUP BY 1)
SELECT r.ingestion_ts, r.pages, r.row_count, coalesce(c.distinct_coins, 0) AS distinct_coins,
       coalesce(c.repeated_keys, 0) AS repeated_keys, r.null_ids, r.min_page, r.max_page
FROM r LEFT JOIN c USING (ingestion_ts)
"""

_DAILY_AVG = """
SELECT coin_id, CAST(ingestion_ts AS DATE) AS ingestion_date, avg(current_price) AS avg_price
FROM market_history WHERE coin_id IS NOT NULL GROUP BY 1, 2 HAVING avg(current_price) IS NOT NULL
"""

DAY_OVER_DAY_PRICE_CHANGE_SQL = f"""
WITH d AS ({_DAILY_AVG}),
l AS (SELECT *, lag(ingestion_date) OVER w AS prev_date, lag(avg_price) OVER w AS prev_avg_price
      FROM d WINDOW w AS (PARTITION BY coin_id ORDER BY ingestion_date))
SELECT coin_id, ingestion_date, avg_price, prev_date, prev_avg_price,
       CASE WHEN prev_avg_price <> 0 THEN 100 * (avg_price - prev_avg_price) / prev_avg_price END AS change_pct
FROM l
"""

DAILY_MARKET_CAP_RANK_SQL = """
WITH d AS (SELECT coin_id, CAST(ingestion_ts AS DATE) AS ingestion_date, max(market_cap) AS max_market_cap
           FROM market_history WHERE coin_id IS NOT NULL GROUP BY 1, 2 HAVING max(market_cap) IS NOT NULL)
SELECT ingestion_date, coin_id, max_market_cap,
       CAST(rank() OVER (PARTITION BY ingestion_date ORDER BY max_market_cap DESC) AS INTEGER) AS cap_rank,
       count(*) OVER (PARTITION BY ingestion_date) AS assets_ranked
FROM d
"""

TOP_VOLUME_COINS_DAILY_SQL = """
WITH d AS (SELECT coin_id, CAST(ingestion_ts AS DATE) AS ingestion_date, sum(total_volume) AS daily_volume
           FROM market_history WHERE coin_id IS NOT NULL GROUP BY 1, 2 HAVING sum(total_volume) IS NOT NULL),
r AS (SELECT ingestion_date, coin_id, daily_volume,
             CAST(rank() OVER (PARTITION BY ingestion_date ORDER BY daily_volume DESC) AS INTEGER) AS vol_rank FROM d)
SELECT * FROM r WHERE vol_rank <= 10
"""

MARKET_CAP_SHARE_DAILY_SQL = """
WITH r AS (SELECT coin_id, CAST(ingestion_ts AS DATE) AS ingestion_date, market_cap,
                  row_number() OVER (PARTITION BY coin_id, CAST(ingestion_ts AS DATE)
                                     ORDER BY ingestion_ts DESC, market_cap DESC) AS k
           FROM market_history WHERE coin_id IS NOT NULL AND market_cap IS NOT NULL),
l AS (SELECT ingestion_date, coin_id, market_cap AS day_cap FROM r WHERE k = 1)
SELECT ingestion_date, coin_id, day_cap,
       CASE WHEN sum(day_cap) OVER (PARTITION BY ingestion_date) <> 0
            THEN day_cap / sum(day_cap) OVER (PARTITION BY ingestion_date) END AS share
FROM l
"""

MARKET_INDEX_DAILY_SQL = f"""
WITH l AS (SELECT ingestion_date, coin_id, day_cap FROM ({MARKET_CAP_SHARE_DAILY_SQL})),
d AS (SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS before FROM (SELECT DISTINCT ingestion_date FROM l)),
g AS (SELECT d.ingestion_date, count(p.coin_id) AS common_assets,
             sum(l.day_cap) FILTER (p.coin_id IS NOT NULL) / nullif(sum(p.day_cap), 0) AS growth
      FROM d JOIN l USING (ingestion_date) LEFT JOIN l p ON p.ingestion_date = d.before AND p.coin_id = l.coin_id GROUP BY 1)
SELECT *, 100 * product(coalesce(growth, 1)) OVER (ORDER BY ingestion_date) AS index_value FROM g
"""

MISSING_SNAPSHOT_DAYS_SQL = """
WITH p AS (SELECT DISTINCT coin_id, CAST(ingestion_ts AS DATE) AS d FROM market_history WHERE coin_id IS NOT NULL),
s AS (SELECT coin_id, min(d) AS d0, max(d) AS d1 FROM p GROUP BY 1),
c AS (SELECT coin_id, CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
             AS missing_date FROM s)
SELECT coin_id, missing_date FROM c
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.coin_id = c.coin_id AND p.d = c.missing_date)
"""

_ONE_PER_KEY = """
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_id, ingestion_ts ORDER BY page_number ASC NULLS LAST) AS k
  FROM market_history WHERE coin_id IS NOT NULL {extra}) WHERE k = 1
"""

SNAPSHOT_CHANGE_FEED_SQL = f"""
WITH one AS ({_ONE_PER_KEY.format(extra="")}),
l AS (SELECT coin_id, ingestion_ts, current_price, market_cap, total_volume, name,
             lag(ingestion_ts) OVER w AS prev_ts, lag(current_price) OVER w AS prev_price,
             lag(market_cap) OVER w AS pm, lag(total_volume) OVER w AS pv, lag(name) OVER w AS pn,
             row_number() OVER w AS i
      FROM one WINDOW w AS (PARTITION BY coin_id ORDER BY ingestion_ts))
SELECT coin_id, ingestion_ts, prev_ts, current_price, prev_price, current_price - prev_price AS price_change,
       market_cap - pm AS market_cap_change, total_volume - pv AS volume_change,
       name IS DISTINCT FROM pn AS name_changed
FROM l WHERE i > 1
"""

HISTORY_DUPLICATE_AUDIT_SQL = """
WITH v AS (SELECT coin_id, ingestion_ts, symbol, name, current_price, market_cap, total_volume, page_number, source,
                  count(*) AS n FROM market_history GROUP BY ALL),
k AS (SELECT coin_id, ingestion_ts, sum(n) AS copies, count(*) AS variants FROM v GROUP BY 1, 2 HAVING sum(n) >= 2),
p AS (SELECT coin_id, ingestion_ts, list_sort(list(page_number) FILTER (WHERE page_number IS NOT NULL)) AS pages
      FROM market_history GROUP BY 1, 2)
SELECT k.coin_id, k.ingestion_ts, CAST(k.copies AS BIGINT) AS copies,
       coalesce(p.pages, CAST([] AS INTEGER[])) AS pages, k.variants = 1 AS identical
FROM k JOIN p ON k.coin_id IS NOT DISTINCT FROM p.coin_id AND k.ingestion_ts = p.ingestion_ts
"""

STALE_COINS_SQL = """
WITH runs AS (SELECT DISTINCT ingestion_ts FROM market_history WHERE source <> 'ticker_poll'),
last AS (SELECT coin_id, max(ingestion_ts) AS last_seen FROM market_history WHERE coin_id IS NOT NULL GROUP BY 1)
SELECT coin_id, last_seen, (SELECT count(*) FROM runs WHERE runs.ingestion_ts > last.last_seen) AS missed_runs
FROM last WHERE last_seen < (SELECT max(ingestion_ts) FROM runs)
"""

_RETURNS = """
r AS (SELECT coin_id, CAST(ingestion_ts AS DATE) AS d, current_price,
             row_number() OVER (PARTITION BY coin_id, CAST(ingestion_ts AS DATE)
                                ORDER BY ingestion_ts DESC, current_price ASC) AS k
      FROM market_history WHERE coin_id IS NOT NULL AND current_price > 0),
c AS (SELECT coin_id, d, current_price AS close FROM r WHERE k = 1),
x AS (SELECT coin_id, d, ln(close / lag(close) OVER (PARTITION BY coin_id ORDER BY d)) AS ret FROM c)
"""

PRICE_RETURN_VOLATILITY_SQL = f"""
WITH {_RETURNS}
SELECT coin_id, count(ret) AS returns, avg(ret) AS mean_return, stddev_samp(ret) AS stddev_return,
       min(d) AS first_date, max(d) AS last_date
FROM x GROUP BY 1 HAVING count(ret) >= 2
"""

PRICE_CORRELATION_DAILY_RETURNS_SQL = f"""
WITH {_RETURNS},
lt AS (SELECT max(ingestion_ts) AS t FROM market_history WHERE source <> 'ticker_poll'),
top AS (SELECT coin_id FROM (SELECT coin_id, max(market_cap) AS cap FROM market_history, lt
                             WHERE coin_id IS NOT NULL AND market_cap IS NOT NULL AND ingestion_ts = lt.t GROUP BY 1)
        ORDER BY cap DESC, coin_id ASC LIMIT 50),
ret AS (SELECT * FROM x WHERE ret IS NOT NULL AND coin_id IN (SELECT coin_id FROM top)),
pairs AS (SELECT a.coin_id AS coin_a, b.coin_id AS coin_b FROM top a, top b WHERE a.coin_id < b.coin_id),
j AS (SELECT a.coin_id AS ca, b.coin_id AS cb, a.ret AS ra, b.ret AS rb FROM ret a JOIN ret b ON a.d = b.d)
SELECT p.coin_a, p.coin_b, count(j.ra) AS common_days,
       CASE WHEN count(j.ra) >= 3 AND var_samp(j.ra) > 0 AND var_samp(j.rb) > 0 THEN corr(j.ra, j.rb) END AS correlation
FROM pairs p LEFT JOIN j ON j.ca = p.coin_a AND j.cb = p.coin_b GROUP BY 1, 2
"""

ROLLING_7DAY_AVG_PRICE_SQL = f"""
WITH d AS ({_DAILY_AVG})
SELECT coin_id, ingestion_date, avg_price, avg(avg_price) OVER w AS avg_7d,
       CAST(count(*) OVER w AS INTEGER) AS days_in_window
FROM d WINDOW w AS (PARTITION BY coin_id ORDER BY ingestion_date
                    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

MARKET_TOTALS_PER_RUN_SQL = f"""
WITH one AS ({_ONE_PER_KEY.format(extra="AND source <> 'ticker_poll'")})
SELECT ingestion_ts, count(*) AS assets, count(current_price) AS priced_assets,
       sum(market_cap) AS total_market_cap, sum(total_volume) AS total_volume
FROM one GROUP BY 1
"""

DAILY_PRICE_OHLC_SQL = """
SELECT coin_id, CAST(ingestion_ts AS DATE) AS ingestion_date,
       first(current_price ORDER BY ingestion_ts ASC, current_price ASC) AS open,
       max(current_price) AS high, min(current_price) AS low,
       first(current_price ORDER BY ingestion_ts DESC, current_price DESC) AS close,
       count(*) AS snapshots
FROM market_history WHERE coin_id IS NOT NULL AND current_price IS NOT NULL GROUP BY 1, 2
"""

TIMESTAMP_TEXT_ROUNDTRIP_SQL = """
SELECT DISTINCT ingestion_ts,
       strftime(ingestion_ts, '%Y-%m-%dT%H:%M:%S') ||
       CASE WHEN microsecond(ingestion_ts) % 1000000 <> 0
            THEN '.' || lpad(CAST(microsecond(ingestion_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS iso_text,
       strftime(ingestion_ts, '%Y%m%dT%H%M%S') AS stamp,
       ingestion_ts AS parsed
FROM market_history
"""

RUN_HISTORY_AUDIT_SQL = f"""
WITH c AS (SELECT r.run_id, r.run_type, r.state, r.start_ts,
                  (SELECT count(*) FROM market_history h WHERE h.source <> 'ticker_poll'
                     AND h.ingestion_ts >= r.start_ts
                     AND h.ingestion_ts <= coalesce(r.end_ts, r.start_ts + INTERVAL 1 HOUR)) AS history_rows
           FROM dag_runs r WHERE r.start_ts < TIMESTAMP '{AUDIT_BEFORE}')
SELECT *, (state = 'success') = (history_rows > 0) AS consistent FROM c
"""

HISTORY_RANGE_SQL = f"""
SELECT coin_id, symbol, name, current_price, market_cap, total_volume, page_number, ingestion_ts, source
FROM market_history WHERE ingestion_ts >= TIMESTAMP '{RANGE_START}' AND ingestion_ts < TIMESTAMP '{RANGE_END}'
"""

WRITE_PARTITIONED_HISTORY_SQL = """
SELECT CAST(ingestion_ts AS DATE) AS ingestion_date, count(*) AS row_count FROM market_history GROUP BY 1
"""

MARKET_BREADTH_DAILY_SQL = f"""
WITH {_RETURNS},
m AS (SELECT d AS ingestion_date, sign(close - lag(close) OVER (PARTITION BY coin_id ORDER BY d)) AS mv FROM c)
SELECT ingestion_date, count(*) FILTER (WHERE mv > 0) AS advancing, count(*) FILTER (WHERE mv < 0) AS declining,
       count(*) FILTER (WHERE mv = 0) AS unchanged,
       CASE WHEN count(*) FILTER (WHERE mv < 0) > 0
            THEN count(*) FILTER (WHERE mv > 0) / count(*) FILTER (WHERE mv < 0) END AS ad_ratio
FROM m WHERE mv IS NOT NULL GROUP BY 1
"""

LATEST_ACTIVE_PER_COIN_SQL = f"""
WITH runs AS (SELECT DISTINCT ingestion_ts FROM market_history WHERE source <> 'ticker_poll'
              ORDER BY ingestion_ts DESC LIMIT {ACTIVE_RUNS}),
l AS (SELECT coin_id, symbol, name, current_price, market_cap, total_volume, ingestion_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY ingestion_ts DESC, page_number ASC NULLS LAST) AS r
        FROM market_history WHERE coin_id IS NOT NULL) WHERE r = 1)
SELECT * FROM l WHERE ingestion_ts >= (SELECT min(ingestion_ts) FROM runs)
"""

INTRADAY_VOLUME_PROFILE_SQL = """
SELECT coin_id, CAST(hour(ingestion_ts) AS INTEGER) AS hour_of_day, count(*) AS snapshots, sum(total_volume) AS hour_volume,
       sum(total_volume) / nullif(sum(sum(total_volume)) OVER (PARTITION BY coin_id), 0) AS volume_share
FROM market_history GROUP BY 1, 2
"""

SHARED_SYMBOLS_SQL = """
SELECT symbol, count(DISTINCT coin_id) AS assets, list(DISTINCT coin_id ORDER BY coin_id) AS coin_ids
FROM (SELECT coin_id, lower(trim(nfc_normalize(symbol))) AS symbol FROM market_history)
WHERE coin_id IS NOT NULL AND symbol <> '' GROUP BY 1 HAVING count(DISTINCT coin_id) > 1
"""

MAX_DRAWDOWN_PER_COIN_SQL = f"""
WITH {_RETURNS},
h AS (SELECT coin_id, d, close AS p, max(close) OVER (PARTITION BY coin_id ORDER BY d) AS high FROM c),
f AS (SELECT coin_id, max(1 - p / high) AS dd FROM h GROUP BY 1),
t AS (SELECT h.coin_id, f.dd, min(h.d) AS trough, min_by(h.high, h.d) AS high FROM h JOIN f ON h.coin_id = f.coin_id AND 1 - h.p / h.high = f.dd GROUP BY ALL)
SELECT coin_id, dd AS max_drawdown, CASE WHEN dd > 0 THEN trough END AS trough_date,
       CASE WHEN dd > 0 THEN (SELECT max(d) FROM h WHERE h.coin_id = t.coin_id AND h.d < t.trough AND h.p = t.high) END AS peak_date,
       CASE WHEN dd > 0 THEN EXISTS (SELECT 1 FROM h WHERE h.coin_id = t.coin_id AND h.d > t.trough AND h.p >= t.high) END AS recovered
FROM t
"""
