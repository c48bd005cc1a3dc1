"""Digests find every key in which two copies of the history differ, and only changed days are read again."""

import datetime as dt

from pyspark.sql import functions as F

from marketflow.sources import compare, tables


def test_every_changed_key_is_found_and_unchanged_days_are_not_read(spark, small_dir, tmp_path, monkeypatch):
    history = tables.read_table(spark, small_dir, "market_history")
    a, b = (tables.write_history(history.repartition(n), str(tmp_path / name)) for n, name in ((1, "a"), (3, "b")))
    stores = str(tmp_path / "da"), str(tmp_path / "db")
    assert compare.compare_copies(spark, a, b, stores).count() == 0

    # One day of copy b: a value gone, a row doubled, a row lost, another added.
    day = dt.date(2024, 2, 3)
    rows = tables.materialize(tables.read_days(spark, b, [day]).where("coin_id is not null and symbol is not null"), "day")
    all_rows = tables.materialize(tables.read_days(spark, b, [day]), "day")
    picked = rows.groupBy("coin_id", "ingestion_ts").count().where("count = 1").orderBy("coin_id", "ingestion_ts").limit(3).collect()
    is_key = lambda r: (F.col("coin_id") == r.coin_id) & (F.col("ingestion_ts") == F.lit(r.ingestion_ts))
    blank, double, lost = map(is_key, picked)
    first = all_rows.where(double)
    changed = all_rows.where(~F.coalesce(lost, F.lit(False))).withColumn("symbol", F.when(~F.coalesce(blank, F.lit(False)), F.col("symbol")))
    changed = changed.union(first).union(first.withColumn("coin_id", F.lit("new-one")))
    tables.replace_days(tables.materialize(changed, "changed"), b, [day])

    read, days = tables.read_days, []
    monkeypatch.setattr(compare, "read_days", lambda spark, path, wanted: days.extend(wanted) or read(spark, path, wanted))
    found = {(r.coin_id, r.ingestion_ts): (r.rows_a, r.rows_b, r.status) for r in compare.compare_copies(spark, a, b, stores).collect()}
    keys = [(r.coin_id, r.ingestion_ts) for r in picked]
    assert found == {keys[0]: (1, 1, "changed"), keys[1]: (1, 2, "changed"), keys[2]: (1, 0, "only_a"), ("new-one", keys[1][1]): (0, 1, "only_b")}
    assert set(days) == {day}


def test_digest_tells_where_nulls_are(spark):
    rows = [("a", None, "x", -0.0), ("a", "x", None, 0.0)]
    one, two = (
        spark.createDataFrame([(*row, 1.0, 1.0, 1, dt.datetime(2024, 1, 1), "s", dt.date(2024, 1, 1))], f"{tables.SNAPSHOT_DDL}, ingestion_date date") for row in rows
    )
    digest = lambda df: compare.row_digests(df).first()
    assert digest(one) != digest(two) and digest(one) == digest(one.withColumn("current_price", F.lit(0.0)))
