"""Analytics over the snapshot history.

Per-row work is done by aggregates that combine before the shuffle
(``groupBy``, struct ``max``/``min`` picks), or by the range-split
operators in :mod:`marketflow.operators.sequence`.  Plain windows are used
only over per-asset daily series (one row per asset and day, so a series is
bounded by the calendar) and over per-day rankings of assets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.text import canonical_text
from marketflow.functions.timefmt import calendar_date, compact_stamp, epoch_micros, iso_text, parse_iso
from marketflow.operators.gold import latest_snapshot
from marketflow.operators.pick import lowest_page_per_key, pick_row
from marketflow.operators.sequence import sum_before, with_previous
from marketflow.schemas import SNAPSHOT_COLUMNS, TICKER_SOURCE
from marketflow.sources.tables import materialize

DAY = "ingestion_date"


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, calendar_date("ingestion_ts"))


def market_rows(history: DataFrame) -> DataFrame:
    """Rows served by market runs, i.e. not by the flagship ticker poll."""
    return history.filter(F.col("source") != F.lit(TICKER_SOURCE))


def _known(history: DataFrame) -> DataFrame:
    return history.filter(F.col("coin_id").isNotNull())


# ---- per asset -------------------------------------------------------------

def first_last_seen(history: DataFrame) -> DataFrame:
    """First and last snapshot time, row count, day count and sources of every asset."""
    return _known(history).groupBy("coin_id").agg(
        F.min("ingestion_ts").alias("first_seen"),
        F.max("ingestion_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
        F.count_distinct(calendar_date("ingestion_ts")).alias("days"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )


def symbol_name_versions(history: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Versioned (symbol, name) history per asset, like a type-2 dimension.

    Values are compared in NFC form, trimmed, symbols lower-cased.  On a day
    with one pair only, a version can start just at the day's first snapshot,
    so such a day counts as one row; all snapshots are read only for the days
    on which an asset carried several pairs.
    """
    rows = _with_day(history.filter(F.col("coin_id").isNotNull() & F.col("symbol").isNotNull() & F.col("name").isNotNull()))
    pair = [canonical_text("symbol", lower=True).alias("symbol"), canonical_text("name").alias("name")]
    forms = rows.groupBy("coin_id", DAY, "symbol", "name").agg(F.min("ingestion_ts").alias("ingestion_ts"))
    days = forms.select("coin_id", DAY, "ingestion_ts", *pair).groupBy("coin_id", DAY, "symbol", "name")
    days = materialize(days.agg(F.min("ingestion_ts").alias("ingestion_ts")), "symbol_days")
    # Stored, so that the join with the history knows how small it is.
    mixed = materialize(days.groupBy("coin_id", DAY).count().filter("count > 1").drop("count"), "mixed_symbol_days")
    settled = days.join(mixed, ["coin_id", DAY], "left_anti").select("coin_id", "ingestion_ts", "symbol", "name")
    within = lowest_page_per_key(rows.join(mixed, ["coin_id", DAY], "left_semi").drop(DAY)).select("coin_id", "ingestion_ts", *pair)
    one = materialize(settled.unionByName(within), "symbol_steps")
    prev = with_previous(one, ["coin_id"], "ingestion_ts", ["symbol", "name"], hot_rows=hot_rows)
    starts = prev.filter(
        ~F.col("has_previous") | (F.col("symbol") != F.col("prev_symbol")) | (F.col("name") != F.col("prev_name"))
    ).select("coin_id", "symbol", "name", F.col("ingestion_ts").alias("valid_from"))
    nxt = with_previous(starts, ["coin_id"], "valid_from", ["valid_from"], ascending=False, prefix="next_", hot_rows=hot_rows)
    return nxt.select(
        "coin_id", "symbol", "name", "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        F.col("next_valid_from").isNull().alias("is_current"),
    )


def change_feed(history: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Each snapshot after an asset's first, with the previous one's values and the moves."""
    cols = ["ingestion_ts", "current_price", "market_cap", "total_volume", "name"]
    one = materialize(lowest_page_per_key(_known(history), ("coin_id", "ingestion_ts")).select("coin_id", *cols), "change_feed")
    prev = with_previous(one, ["coin_id"], "ingestion_ts", cols, hot_rows=hot_rows).filter("has_previous")
    return prev.select(
        "coin_id", "ingestion_ts",
        F.col("prev_ingestion_ts").alias("prev_ts"),
        "current_price",
        F.col("prev_current_price").alias("prev_price"),
        (F.col("current_price") - F.col("prev_current_price")).alias("price_change"),
        (F.col("market_cap") - F.col("prev_market_cap")).alias("market_cap_change"),
        (F.col("total_volume") - F.col("prev_total_volume")).alias("volume_change"),
        (~F.col("name").eqNullSafe(F.col("prev_name"))).alias("name_changed"),
    )


def missing_days(history: DataFrame) -> DataFrame:
    """Dates between an asset's first and last day on which it has no snapshot."""
    present = _with_day(_known(history)).select("coin_id", DAY).distinct()
    spans = present.groupBy("coin_id").agg(F.min(DAY).alias("d0"), F.max(DAY).alias("d1"))
    calendar = spans.select("coin_id", F.explode(F.sequence("d0", "d1")).alias(DAY))
    return calendar.join(present, ["coin_id", DAY], "left_anti").select("coin_id", F.col(DAY).alias("missing_date"))


def duplicate_keys_audit(history: DataFrame, keys=("coin_id", "ingestion_ts"), compare=None) -> DataFrame:
    """Keys with two or more rows: copies, their pages (sorted, repeats kept) and whether all agree.

    One scan and two aggregations: copies are first counted per distinct row
    (so a key with a huge number of identical copies is reduced before it is
    shuffled), then per key.  ``compare`` names the columns that must agree.
    """
    keys = list(keys)
    compare = list(compare or [c for c in SNAPSHOT_COLUMNS if c not in keys])
    group = keys + compare + ([] if "page_number" in compare else ["page_number"])
    rows = history.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    per_key = rows.groupBy(*keys).agg(
        F.sum("_n").alias("copies"),
        F.size(F.collect_set(F.struct(*compare))).alias("_variants"),
        F.sort_array(F.collect_list(F.struct("page_number", "_n"))).alias("_pages"),
    ).filter(F.col("copies") >= 2)
    pages = F.flatten(F.transform(
        F.filter("_pages", lambda p: p["page_number"].isNotNull()),
        lambda p: F.array_repeat(p["page_number"], p["_n"].cast("int")),
    ))
    return per_key.select(*keys, "copies", pages.alias("pages"), (F.col("_variants") == 1).alias("identical"))


def stale_assets(history: DataFrame) -> DataFrame:
    """Assets whose newest snapshot precedes the newest market run, with the runs they missed.

    Runs and last snapshots are put in one order, newest first, and the runs before a snapshot are
    counted; no asset is paired with the runs that it missed.
    """
    newest_first = (-epoch_micros("ingestion_ts")).alias("at")
    runs = market_rows(history).select("ingestion_ts").distinct()
    last = _known(history).groupBy("coin_id").agg(F.max("ingestion_ts").alias("ingestion_ts"))
    marks = runs.select(F.lit(None).cast("string").alias("coin_id"), "ingestion_ts", newest_first, F.lit(1).alias("run")).unionByName(
        last.select("coin_id", "ingestion_ts", newest_first, F.lit(0).alias("run"))
    )
    counted = sum_before(materialize(marks.withColumn("all", F.lit(0)), "runs_and_last_seen"), ["all"], "at", "run", "missed_runs")
    stale = counted.filter(F.col("coin_id").isNotNull() & (F.col("missed_runs") > 0))
    return stale.select("coin_id", F.col("ingestion_ts").alias("last_seen"), F.col("missed_runs").cast("bigint").alias("missed_runs"))


# ---- per day ---------------------------------------------------------------

def daily_measures(history: DataFrame) -> DataFrame:
    """Per (asset, day), known assets only: mean price, peak cap, summed volume."""
    return _with_day(_known(history)).groupBy("coin_id", DAY).agg(
        F.avg("current_price").alias("avg_price"),
        F.max("market_cap").alias("max_market_cap"),
        F.sum("total_volume").alias("daily_volume"),
    )


def day_over_day(history: DataFrame) -> DataFrame:
    """Daily average price against the asset's previous day with one, and the change in percent."""
    daily = daily_measures(history).filter(F.col("avg_price").isNotNull())
    w = Window.partitionBy("coin_id").orderBy(DAY)
    out = daily.select(
        "coin_id", DAY, "avg_price",
        F.lag(DAY).over(w).alias("prev_date"),
        F.lag("avg_price").over(w).alias("prev_avg_price"),
    )
    pct = F.when(F.col("prev_avg_price") != 0, 100 * (F.col("avg_price") - F.col("prev_avg_price")) / F.col("prev_avg_price"))
    return out.withColumn("change_pct", pct)


def market_cap_rank(history: DataFrame) -> DataFrame:
    """Per day, assets ranked by peak market cap; ties share a rank, gaps follow."""
    daily = daily_measures(history).filter(F.col("max_market_cap").isNotNull())
    day = Window.partitionBy(DAY)
    return daily.select(
        DAY, "coin_id", "max_market_cap",
        F.rank().over(day.orderBy(F.desc("max_market_cap"))).alias("cap_rank"),
        F.count(F.lit(1)).over(day).alias("assets_ranked"),
    )


def top_volume(history: DataFrame, top: int = 10) -> DataFrame:
    """Per day, the assets with the ``top`` largest summed volumes, every tie at the cut kept."""
    daily = daily_measures(history).filter(F.col("daily_volume").isNotNull())
    ranked = daily.select(
        DAY, "coin_id", "daily_volume",
        F.rank().over(Window.partitionBy(DAY).orderBy(F.desc("daily_volume"))).alias("vol_rank"),
    )
    return ranked.filter(F.col("vol_rank") <= top)


def daily_cap(history: DataFrame) -> DataFrame:
    """Per (asset, day): ``day_cap``, the last known market cap of the day; the largest if several are tied."""
    rows = _with_day(_known(history).filter(F.col("market_cap").isNotNull()))
    last = pick_row(rows, ["coin_id", DAY], [F.col("ingestion_ts"), F.col("market_cap")], ["coin_id", DAY, "market_cap"])
    return last.withColumnRenamed("market_cap", "day_cap")


def market_cap_share(history: DataFrame) -> DataFrame:
    """Each asset's share of the day's total cap, from its last known cap that day."""
    total = F.sum("day_cap").over(Window.partitionBy(DAY))
    return daily_cap(history).select(DAY, "coin_id", "day_cap", F.when(total != 0, F.col("day_cap") / total).alias("share"))


def market_index(history: DataFrame) -> DataFrame:
    """Daily index of the whole market, 100 on the first day, weighted by market cap.

    Each day's growth compares only the assets with a cap on that day and on the market's day
    before it, so an asset that lists, leaves or lacks a value doesn't move the index.
    """
    caps = materialize(daily_cap(history), "daily_cap")
    # One row per calendar day: these windows run over a table as long as the calendar.
    calendar = Window.partitionBy(F.lit(0)).orderBy(DAY)
    days = caps.select(DAY).distinct().withColumn("_before", F.lag(DAY).over(calendar))
    own = Window.partitionBy("coin_id").orderBy(DAY)
    moves = caps.select(DAY, "day_cap", F.lag(DAY).over(own).alias("_day"), F.lag("day_cap").over(own).alias("_cap"))
    both = moves.join(days, DAY).filter(F.col("_day") == F.col("_before")).groupBy(DAY).agg(
        F.count(F.lit(1)).alias("common_assets"), F.try_divide(F.sum("day_cap"), F.sum("_cap")).alias("growth")
    )
    out = days.join(both, DAY, "left")
    level = 100 * F.product(F.coalesce("growth", F.lit(1.0))).over(calendar)
    return out.select(DAY, F.coalesce("common_assets", F.lit(0)).alias("common_assets"), "growth", level.alias("index_value"))


def price_ohlc(history: DataFrame) -> DataFrame:
    """Daily open, high, low, close and snapshot count of each asset's price."""
    rows = _with_day(_known(history).filter(F.col("current_price").isNotNull()))
    tick = F.struct("ingestion_ts", "current_price")
    return rows.groupBy("coin_id", DAY).agg(
        F.min(tick)["current_price"].alias("open"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.max(tick)["current_price"].alias("close"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def rolling_average(history: DataFrame, days: int = 7) -> DataFrame:
    """Moving mean of the daily average price over the last ``days`` calendar days with prices."""
    daily = daily_measures(history).filter(F.col("avg_price").isNotNull())
    n = F.datediff(F.col(DAY), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("coin_id").orderBy(n).rangeBetween(-(days - 1), 0)
    return daily.select(
        "coin_id", DAY, "avg_price",
        F.avg("avg_price").over(w).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
    )


def daily_close(history: DataFrame) -> DataFrame:
    """Per (asset, day): price of the latest row with a positive price; the smallest if tied."""
    rows = _with_day(_known(history).filter(F.col("current_price") > 0))
    return pick_row(rows, ["coin_id", DAY], [F.col("ingestion_ts"), -F.col("current_price")],
                    ["coin_id", DAY, "current_price"]).withColumnRenamed("current_price", "close")


def _closes_with_returns(history: DataFrame) -> DataFrame:
    """Each daily close with ``ret``, ln(close / previous close); null on an asset's first day."""
    w = Window.partitionBy("coin_id").orderBy(DAY)
    return daily_close(history).select("coin_id", DAY, F.log(F.col("close") / F.lag("close").over(w)).alias("ret"))


def daily_log_returns(history: DataFrame) -> DataFrame:
    """ln(close / previous close) per asset, dated by the later close; gaps allowed."""
    return _closes_with_returns(history).filter(F.col("ret").isNotNull())


def return_volatility(history: DataFrame) -> DataFrame:
    """Count, mean and sample deviation of daily log returns per asset with two or more."""
    return _closes_with_returns(history).groupBy("coin_id").agg(
        F.count("ret").alias("returns"),
        F.avg("ret").alias("mean_return"),
        F.stddev_samp("ret").alias("stddev_return"),
        F.min(DAY).alias("first_date"),
        F.max(DAY).alias("last_date"),
    ).filter(F.col("returns") >= 2)


def largest_assets(history: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` assets with the greatest cap in the latest market run; ties go to the smaller id."""
    runs = market_rows(history)
    latest = runs.agg(F.max("ingestion_ts")).scalar()
    at_latest = _known(history).filter(F.col("market_cap").isNotNull() & (F.col("ingestion_ts") == latest))
    caps = at_latest.groupBy("coin_id").agg(F.max("market_cap").alias("cap"))
    return caps.orderBy(F.desc("cap"), F.asc("coin_id")).limit(n).select("coin_id")


def return_correlations(history: DataFrame, n: int = 50) -> DataFrame:
    """Pearson correlation of daily log returns for every pair of the ``n`` largest assets.

    Only ``n`` assets take part, so the per-day pairs are bounded by
    ``n * (n - 1) / 2``; the pair statistics are plain aggregates.
    """
    top = largest_assets(history, n)
    rets = daily_log_returns(history.join(F.broadcast(top), "coin_id", "left_semi"))
    a = rets.select(F.col("coin_id").alias("coin_a"), DAY, F.col("ret").alias("ra"))
    b = rets.select(F.col("coin_id").alias("coin_b"), DAY, F.col("ret").alias("rb"))
    pairs = a.join(b, DAY).filter(F.col("coin_a") < F.col("coin_b"))
    stats = pairs.groupBy("coin_a", "coin_b").agg(
        F.count(F.lit(1)).alias("common_days"),
        F.corr("ra", "rb").alias("_c"),
        F.var_samp("ra").alias("_va"),
        F.var_samp("rb").alias("_vb"),
    )
    ok = (F.col("common_days") >= 3) & (F.col("_va") > 0) & (F.col("_vb") > 0) & ~F.isnan("_c")
    # The output lists every pair of the chosen assets, also those without common days.
    chosen = top.agg(F.sort_array(F.collect_list("coin_id")).alias("ids"))
    pair = F.flatten(F.transform("ids", lambda x: F.transform(
        F.filter("ids", lambda y: y > x), lambda y: F.struct(x.alias("coin_a"), y.alias("coin_b")))))
    names = chosen.select(F.explode(pair).alias("p")).select("p.coin_a", "p.coin_b")
    return names.join(stats, ["coin_a", "coin_b"], "left").select(
        "coin_a", "coin_b",
        F.coalesce("common_days", F.lit(0)).cast("bigint").alias("common_days"),
        F.when(ok, F.col("_c")).alias("correlation"),
    )


# ---- per run ---------------------------------------------------------------

def page_coverage(history: DataFrame) -> DataFrame:
    """Per market run: pages, rows, distinct assets, assets served twice, rows without an id."""
    m = market_rows(history)
    per_coin = m.filter(F.col("coin_id").isNotNull()).groupBy("ingestion_ts", "coin_id").agg(F.count(F.lit(1)).alias("_n"))
    coins = per_coin.groupBy("ingestion_ts").agg(
        F.count(F.lit(1)).alias("distinct_coins"), F.count(F.when(F.col("_n") >= 2, 1)).alias("repeated_keys")
    )
    runs = m.groupBy("ingestion_ts").agg(
        F.count_distinct("page_number").alias("pages"),
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("coin_id").isNull(), 1)).alias("null_ids"),
        F.min("page_number").alias("min_page"),
        F.max("page_number").alias("max_page"),
    )
    out = runs.join(coins, "ingestion_ts", "left")
    return out.select(
        "ingestion_ts", "pages", "row_count",
        F.coalesce("distinct_coins", F.lit(0)).alias("distinct_coins"),
        F.coalesce("repeated_keys", F.lit(0)).alias("repeated_keys"),
        "null_ids", "min_page", "max_page",
    )


def market_totals(history: DataFrame) -> DataFrame:
    """Per market run: assets counted once per key, priced assets, total cap and volume."""
    one = lowest_page_per_key(_known(market_rows(history)), ("coin_id", "ingestion_ts"))
    return one.groupBy("ingestion_ts").agg(
        F.count(F.lit(1)).alias("assets"),
        F.count("current_price").alias("priced_assets"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("total_volume").alias("total_volume"),
    )


def approx_distinct_per_day(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and an HLL estimate of distinct assets per day."""
    return _with_day(history).groupBy(DAY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("coin_id", rsd).alias("distinct_coins"),
    )


def approx_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per asset: price count and approximate median and 95th percentile (rank error 1/accuracy)."""
    rows = _known(history).filter(F.col("current_price").isNotNull())
    q = F.percentile_approx("current_price", [0.5, 0.95], accuracy)
    return rows.groupBy("coin_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "coin_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def timestamp_roundtrip(history: DataFrame) -> DataFrame:
    """Each distinct snapshot time with its ISO text, compact stamp and the text parsed back."""
    ts = history.select("ingestion_ts").distinct()
    text = iso_text("ingestion_ts")
    return ts.select("ingestion_ts", text.alias("iso_text"), compact_stamp("ingestion_ts").alias("stamp"),
                     parse_iso(text).alias("parsed"))


def run_audit(runs: DataFrame, history: DataFrame, before: str, default_hours: int = 1) -> DataFrame:
    """Scheduler runs matched to the market rows whose snapshot time lies in their run window.

    A range join: rows are first counted per snapshot time, both sides are
    bucketed by hour, and each run is expanded only over the hours it spans.
    """
    hour = 3_600_000_000
    counts = market_rows(history).groupBy("ingestion_ts").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_h", F.floor(epoch_micros("ingestion_ts") / hour))
    r = runs.filter(F.col("start_ts") < F.lit(before).cast("timestamp_ntz"))
    end = F.coalesce(F.col("end_ts"), F.col("start_ts") + F.expr(f"INTERVAL {default_hours} HOURS"))
    r = r.withColumn("_end", end)
    spans = r.select(
        "run_id", "start_ts", "_end",
        F.explode(F.sequence(F.floor(epoch_micros("start_ts") / hour), F.floor(epoch_micros("_end") / hour))).alias("_h"),
    )
    hits = spans.join(counts, "_h").filter(
        (F.col("ingestion_ts") >= F.col("start_ts")) & (F.col("ingestion_ts") <= F.col("_end"))
    ).groupBy("run_id").agg(F.sum("_n").alias("_rows"))
    out = r.join(hits, "run_id", "left").withColumn("history_rows", F.coalesce("_rows", F.lit(0)).cast("bigint"))
    return out.select(
        "run_id", "run_type", "state", "start_ts", "history_rows",
        ((F.col("state") == "success") == (F.col("history_rows") > 0)).alias("consistent"),
    )



def market_breadth(history: DataFrame) -> DataFrame:
    """Per day: assets whose close rose, fell or stayed against their previous close, and the ratio."""
    closes = daily_close(history)
    w = Window.partitionBy("coin_id").orderBy(DAY)
    moves = closes.select(DAY, F.signum(F.col("close") - F.lag("close").over(w)).alias("_m")).filter(F.col("_m").isNotNull())
    out = moves.groupBy(DAY).agg(
        F.count(F.when(F.col("_m") > 0, 1)).alias("advancing"),
        F.count(F.when(F.col("_m") < 0, 1)).alias("declining"),
        F.count(F.when(F.col("_m") == 0, 1)).alias("unchanged"),
    )
    return out.withColumn("ad_ratio", F.when(F.col("declining") > 0, F.col("advancing") / F.col("declining")))


def active_latest(history: DataFrame, runs: int = 24) -> DataFrame:
    """Latest snapshot of the assets seen in the last ``runs`` market runs; the rest left the feed."""
    recent = market_rows(history).select("ingestion_ts").distinct().orderBy(F.desc("ingestion_ts")).limit(runs)
    cutoff = recent.agg(F.min("ingestion_ts")).scalar()
    latest = latest_snapshot(_known(history))
    return latest.filter(F.col("ingestion_ts") >= cutoff)


def volume_profile(history: DataFrame) -> DataFrame:
    """Per asset and hour of day: snapshots, summed volume and its share of the asset's whole volume."""
    # The text of a zone-less timestamp holds its hour unshifted in any session time zone.
    hour = F.substring(F.col("ingestion_ts").cast("string"), 12, 2).cast("int")
    hours = history.groupBy("coin_id", hour.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.sum("total_volume").alias("hour_volume")
    )
    total = F.sum("hour_volume").over(Window.partitionBy("coin_id"))
    return hours.withColumn("volume_share", F.when(total != 0, F.col("hour_volume") / total))


def shared_symbols(history: DataFrame) -> DataFrame:
    """Symbols, compared in canonical form, that two or more assets have carried."""
    pairs = history.filter(F.col("coin_id").isNotNull() & F.col("symbol").isNotNull()).select("coin_id", "symbol").distinct()
    carried = pairs.select("coin_id", canonical_text("symbol", lower=True).alias("symbol")).filter(F.col("symbol") != "").distinct()
    assets = carried.groupBy("symbol").agg(F.count(F.lit(1)).alias("assets"), F.sort_array(F.collect_list("coin_id")).alias("coin_ids"))
    return assets.filter(F.col("assets") >= 2)


def max_drawdown(history: DataFrame) -> DataFrame:
    """Each asset's deepest fall of the daily close from an earlier high, and whether the price came back."""
    days = Window.partitionBy("coin_id").orderBy(DAY)
    so_far, later = days.rowsBetween(Window.unboundedPreceding, 0), days.rowsBetween(1, Window.unboundedFollowing)
    falls = daily_close(history).withColumn("_high", F.max("close").over(so_far))
    falls = falls.select(
        "coin_id", F.col(DAY).alias("trough_date"), (1 - F.col("close") / F.col("_high")).alias("max_drawdown"),
        F.max(F.when(F.col("close") == F.col("_high"), F.col(DAY))).over(so_far).alias("peak_date"),
        F.coalesce(F.max("close").over(later) >= F.col("_high"), F.lit(False)).alias("recovered"),
    )
    deepest = Window.partitionBy("coin_id").orderBy(F.desc("max_drawdown"), "trough_date")
    one = falls.withColumn("_n", F.row_number().over(deepest)).filter(F.col("_n") == 1)
    fell = lambda name: F.when(F.col("max_drawdown") > 0, F.col(name)).alias(name)
    return one.select("coin_id", "max_drawdown", fell("trough_date"), fell("peak_date"), fell("recovered"))
