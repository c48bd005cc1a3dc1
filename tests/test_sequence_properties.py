"""The range-split ordered operators equal plain windows on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketflow.operators.bronze_audit import late_batches
from marketflow.operators.sequence import number_rows, sum_before, with_previous

BASE = dt.datetime(2024, 1, 1)

# Keys: a hot one, a few small ones and null; times from a narrow range so that ties occur.
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
        st.integers(min_value=0, max_value=40),
        st.one_of(st.none(), st.floats(min_value=-5, max_value=5, allow_nan=False)),
    ),
    min_size=1,
    max_size=60,
)


def _frame(spark, rows):
    data = [(k, BASE + dt.timedelta(minutes=m), v) for k, m, v in rows]
    return spark.createDataFrame(data, "k string, ts timestamp_ntz, v double")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, hot=st.integers(min_value=1, max_value=6), ascending=st.booleans())
def test_row_numbers_match_a_plain_window(spark, rows, hot, ascending):
    df = _frame(spark, rows)
    got = number_rows(df, ["k"], "ts", ascending=ascending, hot_rows=hot)
    order = F.col("ts").asc() if ascending else F.col("ts").desc()
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(order)))
    # Rows tied on time may swap numbers; compare the set of numbers per (key, time).
    a = {(r.k, r.ts): sorted(r.n) for r in got.groupBy("k", "ts").agg(F.collect_list("rn").alias("n")).collect()}
    b = {(r.k, r.ts): sorted(r.n) for r in want.groupBy("k", "ts").agg(F.collect_list("rn").alias("n")).collect()}
    assert a == b


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, hot=st.integers(min_value=1, max_value=6))
def test_previous_rows_match_lag(spark, rows, hot):
    # One row per (key, time), as the operator expects a unique order within a key.
    unique = {}
    for k, m, v in rows:
        unique[(k, m)] = v
    df = _frame(spark, [(k, m, v) for (k, m), v in unique.items()])
    got = with_previous(df, ["k"], "ts", ["ts", "v"], hot_rows=hot)
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select("k", "ts", "v", F.lag("ts").over(w).alias("prev_ts"), F.lag("v").over(w).alias("prev_v"),
                     (F.row_number().over(w) > 1).alias("has_previous"))
    cols = ["k", "ts", "v", "prev_ts", "prev_v", "has_previous"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(map(tuple, want.select(*cols).collect()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, hot=st.integers(min_value=1, max_value=6))
def test_sums_before_count_strictly_earlier_rows(spark, rows, hot):
    got = sum_before(_frame(spark, rows).withColumn("one", F.lit(1)), ["k"], "ts", "one", "n", hot_rows=hot)
    want = [(k, BASE + dt.timedelta(minutes=m), sum(k == other and at < m for other, at, _ in rows)) for k, m, _ in rows]
    assert sorted(map(tuple, got.select("k", "ts", "n").collect()), key=repr) == sorted(want, key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=25))
def test_late_batches_match_all_pairs(spark, times):
    at = lambda minutes: BASE + dt.timedelta(minutes=minutes)
    rows = [(str(i), at(snapshot).isoformat(), at(landed)) for i, (snapshot, landed) in enumerate(times)]
    got = late_batches(spark.createDataFrame(rows, "object_key string, ingestion_ts string, landed_ts timestamp_ntz"))
    newer = {str(i): sum(s > snapshot and x < landed for s, x in times) for i, (snapshot, landed) in enumerate(times)}
    assert {r.object_key: r.newer_landed_before for r in got.collect()} == {key: n for key, n in newer.items() if n}
