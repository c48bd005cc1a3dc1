import math

from pyspark.sql import functions as F

from marketflow.plans import history_jobs as hj
from marketflow.sources import tables


def test_distinct_estimate_within_five_percent(spark, sf_dir):
    got = hj.approx_distinct_coins_daily(spark, sf_dir)
    exact = tables.read_table(spark, sf_dir, "market_history").groupBy(F.to_date("ingestion_ts").alias("ingestion_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("coin_id").alias("exact")
    )
    rows = got.join(exact, "ingestion_date").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.row_count == r.rows
        assert abs(r.distinct_coins - r.exact) <= 0.05 * r.exact


def test_quantiles_within_rank_error(spark, sf_dir):
    got = {r.coin_id: r for r in hj.approx_price_quantiles(spark, sf_dir).collect()}
    prices = tables.read_table(spark, sf_dir, "market_history").filter(
        F.col("coin_id").isNotNull() & F.col("current_price").isNotNull()
    ).groupBy("coin_id").agg(F.sort_array(F.collect_list("current_price")).alias("p")).collect()
    assert len(prices) == len(got)
    for r in prices:
        n = len(r.p)
        g = got[r.coin_id]
        assert g.n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, g.p50), (0.95, g.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(r.p) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
