"""As-of prices, polling sessions and overlapping runs against reference SQL and brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketflow.operators import timeline
from marketflow.operators.sequence import carry_forward
from marketflow.plans import timeline_jobs as jobs
from marketflow.schemas import SNAPSHOT_SCHEMA
from tests.oracle import assert_same_rows, normalized

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["poll_price_deviation", "polling_sessions", "concurrent_runs"])
def test_jobs_equal_their_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), getattr(jobs, f"{name.upper()}_SQL"), path)


@pytest.mark.parametrize("hot_rows", [3, 40, None])
def test_carried_values_do_not_depend_on_the_ranges(spark, hot_rows):
    random.seed(7)
    rows = [(random.choice(["a", "a", "b", None]), random.randint(0, 60), random.choice([None, None, None, i]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, at int, value int, id int")
    found = {r.id: r.known for r in carry_forward(df, ["k"], "at", "value", "known", [F.col("id")], hot_rows).collect()}
    for k, at, _, i in rows:
        before = [x for x in rows if x[0] == k and (x[1], x[3]) <= (at, i) and x[2] is not None]
        assert found[i] == (max(before, key=lambda x: (x[1], x[3]))[2] if before else None)


def test_ties_and_missing_snapshots(spark):
    # Made-up snapshots and polls; the last field tells them apart.
    at = lambda minute: START + dt.timedelta(minutes=minute)
    row = lambda coin, price, page, minute, source: (coin, "s", "n", price, 1.0, 1.0, page, at(minute), source)
    rows = [
        row("a", 9.0, None, 5, "backfill"), row("a", 2.0, 2, 5, "markets_api"), row("a", 4.0, 1, 5, "markets_api"), row("a", 3.0, 1, 5, "markets_api"),
        row("a", None, 1, 8, "markets_api"), row("a", 6.0, None, 4, "ticker_poll"), row("a", 6.0, None, 5, "ticker_poll"),
        row("a", None, None, 9, "ticker_poll"), row("a", 6.0, None, 9, "ticker_poll"), row("a", 6.0, None, 9, "ticker_poll"),
        row(None, 1.0, 1, 1, "markets_api"), row(None, 6.0, None, 9, "ticker_poll"), row("z", 0.0, 1, 1, "markets_api"), row("z", 6.0, None, 2, "ticker_poll"),
    ]
    for hot_rows in (1, None):
        found = timeline.poll_deviation(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), hot_rows)
        got = [(r.coin_id, r.ingestion_ts.minute, r.current_price, r.snapshot_price, r.deviation) for r in found.collect()]
        assert normalized(got) == normalized([
            ("a", 4, 6.0, None, None), ("a", 5, 6.0, 3.0, 1.0), ("a", 9, None, 3.0, None), ("a", 9, 6.0, 3.0, 1.0), ("a", 9, 6.0, 3.0, 1.0),
            (None, 9, 6.0, None, None), ("z", 2, 6.0, 0.0, None),
        ])


def test_sessions_end_at_a_gap_of_exactly_the_break(spark):
    times = [0, 10, 99, 100, 200, 300, 300]
    rows = spark.createDataFrame([("x", START + dt.timedelta(seconds=t)) for t in times], "source string, ingestion_ts timestamp_ntz")
    for hot_rows in (2, None):
        found = timeline.polling_sessions(rows, 100, hot_rows).orderBy("session_start").collect()
        assert [(r.polls, r.longest_gap_s, r.silence_s) for r in found] == [(4, 89.0, 100.0), (1, None, 100.0), (1, None, None)]


@pytest.mark.parametrize("hot_rows", [9, None])
def test_open_runs_against_all_pairs(spark, hot_rows):
    random.seed(11)
    at = lambda minutes: None if minutes is None else START + dt.timedelta(minutes=minutes)
    runs = [(f"r{i}", s := random.randint(0, 200), random.choice([None, s - 5, s, s + random.randint(0, 20), s + 90])) for i in range(70)]
    df = spark.createDataFrame([(i, at(s), at(e)) for i, s, e in runs], "run_id string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    found = {r.run_id: (r.overlapping_runs, r.max_open) for r in timeline.concurrent_runs(df, hot_rows).collect()}
    spans = {i: (s, 10**6 if e is None else max(s, e)) for i, s, e in runs}
    is_open = lambda t: sum(s <= t <= e for s, e in spans.values())
    for i, (s, e) in spans.items():
        others = sum(s2 <= e and e2 >= s for s2, e2 in spans.values()) - 1
        assert found[i] == (others, max(is_open(t) for t in range(s, min(e, 300) + 1)))
    assert timeline.concurrent_runs(df.limit(0)).count() == 0


def test_polls_of_a_busy_asset_over_a_long_time(spark):
    # Made-up prices over ten thousand years: as many microseconds times rows as a busy asset has in months.
    rows = [("a", "s", "n", float(i + 1), 1.0, 1.0, 1, dt.datetime(1 + 100 * i, 1, 1), "ticker_poll" if i % 2 else "markets_api") for i in range(99)]
    found = timeline.poll_deviation(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), 50).collect()
    assert sorted((r.current_price, r.snapshot_price) for r in found) == [(i + 1.0, float(i)) for i in range(1, 99, 2)]


def test_sessions_of_a_busy_source_over_a_long_time(spark):
    # Made-up polls in pairs a minute apart, over ten thousand years.
    times = [dt.datetime(1 + 200 * i, 1, 1, 0, minute) for i in range(50) for minute in (0, 1)]
    found = timeline.polling_sessions(spark.createDataFrame([("x", t) for t in times], "source string, ingestion_ts timestamp_ntz"), hot_rows=50).collect()
    assert sorted((r.session_start, r.polls, r.longest_gap_s) for r in found) == [(t, 2, 60.0) for t in times[::2]]
