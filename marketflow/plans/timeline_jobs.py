"""Jobs about moments in time over the snapshot history and the scheduler's run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import timeline
from marketflow.sources.tables import read_table


def poll_price_deviation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each ticker poll's price had moved from the asset's newest market snapshot."""
    return timeline.poll_deviation(read_table(spark, sf_dir, "market_history"))


def polling_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each source was polled without a break, and the silence after it."""
    return timeline.polling_sessions(read_table(spark, sf_dir, "market_history"))


def concurrent_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many scheduler runs were open together with each run; overlapping runs can overwrite each other's stage."""
    return timeline.concurrent_runs(read_table(spark, sf_dir, "dag_runs"))


# ---- reference SQL (DuckDB) over the input tables ---------------------------

POLL_PRICE_DEVIATION_SQL = """
WITH s AS (SELECT * FROM (
  SELECT coin_id, ingestion_ts, current_price,
         row_number() OVER (PARTITION BY coin_id, ingestion_ts ORDER BY page_number NULLS LAST, current_price) AS k
  FROM market_history WHERE source <> 'ticker_poll' AND current_price IS NOT NULL AND coin_id IS NOT NULL) WHERE k = 1)
SELECT p.coin_id, p.ingestion_ts, p.current_price, s.ingestion_ts AS snapshot_ts, s.current_price AS snapshot_price,
       CASE WHEN s.current_price <> 0 THEN p.current_price / s.current_price - 1 END AS deviation
FROM (SELECT * FROM market_history WHERE source = 'ticker_poll') p
ASOF LEFT JOIN s ON p.coin_id = s.coin_id AND p.ingestion_ts >= s.ingestion_ts
"""

POLLING_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT source, ingestion_ts AS t FROM market_history),
g AS (SELECT *, date_diff('microsecond', lag(t) OVER w, t) / 1e6 AS gap FROM p WINDOW w AS (PARTITION BY source ORDER BY t)),
n AS (SELECT *, sum(CASE WHEN gap < 5400 THEN 0 ELSE 1 END) OVER (PARTITION BY source ORDER BY t) AS k FROM g),
s AS (SELECT source, min(t) AS session_start, max(t) AS session_end, count(*) AS polls, max(gap) FILTER (WHERE gap < 5400) AS longest_gap_s
      FROM n GROUP BY source, k)
SELECT *, date_diff('microsecond', session_end, lead(session_start) OVER (PARTITION BY source ORDER BY session_start)) / 1e6 AS silence_s FROM s
"""

CONCURRENT_RUNS_SQL = """
WITH r AS (SELECT *, CASE WHEN end_ts IS NULL THEN TIMESTAMP '9999-01-01' ELSE greatest(end_ts, start_ts) END AS e FROM dag_runs),
o AS (SELECT a.start_ts, count(*) AS n FROM (SELECT DISTINCT start_ts FROM r) a JOIN r b ON b.start_ts <= a.start_ts AND b.e >= a.start_ts GROUP BY 1)
SELECT run_id, start_ts, end_ts,
       (SELECT count(*) FROM r b WHERE b.start_ts <= a.e AND b.e >= a.start_ts) - 1 AS overlapping_runs,
       (SELECT max(n) FROM o WHERE o.start_ts BETWEEN a.start_ts AND a.e) AS max_open
FROM r a
"""
