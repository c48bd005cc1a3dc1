import os

import pytest
from pyspark.sql import functions as F

from marketflow.operators import merge
from marketflow.plans import load_jobs as lj
from marketflow.schemas import KEY_COLUMNS
from marketflow.session import fresh_dir
from marketflow.sources import tables
from tests.oracle import assert_same_rows

CASES = [
    ("upsert_history", lj.UPSERT_HISTORY_SQL),
    ("load_stage_into_history", lj.LOAD_STAGE_INTO_HISTORY_SQL),
    ("upsert_replay", lj.UPSERT_REPLAY_SQL),
    ("daily_rollup_for_days", lj.DAILY_ROLLUP_FOR_DAYS_SQL),
    ("upsert_matched_rows", lj.UPSERT_MATCHED_ROWS_SQL),
    ("upsert_inserted_rows", lj.UPSERT_INSERTED_ROWS_SQL),
    ("duplicate_stage_keys", lj.DUPLICATE_STAGE_KEYS_SQL),
    ("null_key_rows", lj.NULL_KEY_ROWS_SQL),
    ("stage_overwrite", lj.STAGE_OVERWRITE_SQL),
    ("stage_external_scan", lj.STAGE_EXTERNAL_SCAN_SQL),
    ("batch_change_summary", lj.BATCH_CHANGE_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, sql):
    assert_same_rows(getattr(lj, name)(spark, sf_dir), sql, sf_dir)


def test_dedupe_first_page_keeps_lowest_page(spark, sf_dir):
    stage = tables.read_table(spark, sf_dir, "market_stage")
    got = lj.dedupe_first_page(spark, sf_dir)
    assert got.count() == got.select(*KEY_COLUMNS).distinct().count()
    lowest = stage.filter(F.col("coin_id").isNotNull()).groupBy(*KEY_COLUMNS).agg(F.min("page_number").alias("p"))
    assert got.join(lowest, KEY_COLUMNS).filter(F.col("p") != F.col("page_number")).count() == 0
    assert got.count() == lowest.count()


def _rows(spark, data):
    df = spark.createDataFrame(
        data,
        "coin_id string, symbol string, name string, current_price double, market_cap double, "
        "total_volume double, page_number int, ts string, source string",
    )
    return df.withColumn("ingestion_ts", F.col("ts").cast("timestamp_ntz")).drop("ts").select(
        "coin_id", "symbol", "name", "current_price", "market_cap", "total_volume", "page_number", "ingestion_ts", "source"
    )


SEED = [
    ("alpha", "alp", "Alpha", 10.0, 1000.0, 5.0, 1, "2024-03-01 08:00:00", "seed"),
    ("alpha", "alp", "Alpha", 20.0, 3000.0, 7.0, 1, "2024-03-01 23:59:59.999999", "seed"),
    ("beta", "bet", "Beta", 2.0, 50.0, 1.0, 2, "2024-03-01 08:00:00", "seed"),
    ("gamma", "gam", "Gamma", None, None, None, 3, "2024-03-01 08:00:00", "seed"),
    (None, "", "", 1.0, 1.0, 1.0, 1, "2024-02-01 08:00:00", "seed"),
]
STAGE = [
    ("alpha", "alp", "Alpha", 30.0, 2000.0, None, 1, "2024-03-01 23:59:59.999999", "fix"),
    ("alpha", "alp", "Alpha Two", None, 4000.0, 9.0, 1, "2024-03-02 00:00:00", "fix"),
    ("beta", "bet", "Beta", 4.0, 80.0, 3.0, 2, "2024-02-29 12:00:00", "fix"),
    (None, "", "", 1.0, 1.0, 1.0, 1, "2024-03-02 00:00:00", "fix"),
]


def _partition_files(path):
    out = {}
    for d in sorted(os.listdir(path)):
        if d.startswith("ingestion_date="):
            out[d] = sorted(f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet"))
    return out


def test_worked_example_load_is_idempotent_and_local(spark):
    path = tables.write_history(_rows(spark, SEED), fresh_dir(spark, "history"))
    q = fresh_dir(spark, "quarantine")
    before = _partition_files(path)
    lj.load_into_history(spark, path, _rows(spark, STAGE), q)
    once = sorted(tables.read_history(spark, path).collect(), key=str)
    after_first = _partition_files(path)
    assert after_first["ingestion_date=2024-02-01"] == before["ingestion_date=2024-02-01"]
    lj.load_into_history(spark, path, _rows(spark, STAGE), q)
    twice = sorted(tables.read_history(spark, path).collect(), key=str)
    assert once == twice
    assert len(once) == 7  # six keyed rows plus the untouched null-key row
    alpha_late = [r for r in once if r.coin_id == "alpha" and r.ingestion_ts.hour == 23]
    assert alpha_late[0].current_price == 30.0 and alpha_late[0].total_volume is None
    assert spark.read.parquet(q).count() == 2


def test_history_rows_without_a_time_stay(spark):
    timeless = ("alpha", "alp", "Alpha", 1.0, 1.0, 1.0, 1, None, "seed")
    merged = merge.upsert(_rows(spark, [*SEED, timeless]), merge.dedupe_first_page(_rows(spark, STAGE)))
    assert [r.source for r in merged.filter("coin_id = 'alpha' and ingestion_ts is null").collect()] == ["seed"]


def test_upsert_twice_equals_once(spark, sf_dir):
    hist = tables.read_table(spark, sf_dir, "market_history")
    src = merge.dedupe_first_page(tables.read_table(spark, sf_dir, "market_stage"))
    once = merge.upsert(hist, src)
    twice = merge.upsert(once, src)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_stage_corrections_match_brute_force(spark, sf_dir):
    hist = tables.read_table(spark, sf_dir, "market_history").toPandas()
    kept = lj.dedupe_first_page(spark, sf_dir).toPandas()
    got = {tuple(r) for r in lj.stage_corrections(spark, sf_dir).collect()}
    cols = ["symbol", "name", "current_price", "market_cap", "total_volume", "page_number", "source"]
    want = set()
    m = kept.merge(hist, on=["coin_id", "ingestion_ts"], suffixes=("", "_h"))
    for _, r in m.iterrows():
        for c in cols:
            new, old = r[c], r[c + "_h"]
            same = (old != old and new != new) or (old is None and new is None) or old == new
            if not same:
                want.add((r["coin_id"], r["ingestion_ts"].to_pydatetime(), c, old, new))
    got_n = {(a, b, c, None if d is None else (float(d) if c in cols[2:6] else d),
              None if e is None else (float(e) if c in cols[2:6] else e)) for a, b, c, d, e in got}
    want_n = {(a, b, c, None if d != d or d is None else (float(d) if c in cols[2:6] else d),
               None if e != e or e is None else (float(e) if c in cols[2:6] else e)) for a, b, c, d, e in want}
    assert got_n == want_n
