"""Questions about moments in time: what was known then, what went on without a break, what was open at once.

None of them pairs rows by a range of times.  Each follows the rows in order, range by range, with
the operators of :mod:`marketflow.operators.sequence`, so a key with most of the rows is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.timefmt import epoch_micros
from marketflow.operators.sequence import carry_forward, sum_before, with_previous
from marketflow.schemas import TICKER_SOURCE
from marketflow.sources.tables import materialize

SESSION_BREAK_S = 90 * 60


def poll_deviation(history: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Every ticker poll with the newest market snapshot of its asset at that moment, and how far the price had moved.

    Polls and snapshots are put in one order of time and each asset's last snapshot is carried
    forward.  At equal times snapshots come before polls; of several snapshots the one of the lowest
    page counts, then the smallest price.
    """
    poll = F.col("source") == TICKER_SOURCE
    rows = history.filter(poll | F.col("current_price").isNotNull()).select(
        "coin_id", "ingestion_ts", "current_price", "page_number", poll.alias("is_poll"),
        F.when(~poll & F.col("coin_id").isNotNull(), F.struct(F.col("ingestion_ts").alias("ts"), F.col("current_price").alias("price"))).alias("snapshot"),
    )
    # Polls without an id have no snapshot and need no order.
    named, unnamed = rows.filter(F.col("coin_id").isNotNull()), rows.filter(F.col("coin_id").isNull() & F.col("is_poll"))
    order = [F.col("is_poll"), F.col("page_number").desc_nulls_first(), F.col("current_price").desc()]
    known = carry_forward(named, ["coin_id"], "ingestion_ts", "snapshot", "known", order, hot_rows).filter("is_poll")
    polls = known.unionByName(unnamed.withColumn("known", F.col("snapshot")))
    price = F.col("known.price")
    return polls.select(
        "coin_id", "ingestion_ts", "current_price", F.col("known.ts").alias("snapshot_ts"), price.alias("snapshot_price"),
        F.when(price != 0, F.col("current_price") / price - 1).alias("deviation"),
    )


def _seconds(earlier: str, later: str) -> Column:
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(1e6)


def polling_sessions(history: DataFrame, break_s: int = SESSION_BREAK_S, hot_rows: int | None = None) -> DataFrame:
    """Per source the periods in which each poll came less than ``break_s`` seconds after the one before."""
    polls = materialize(history.select("source", "ingestion_ts").distinct(), "polls")
    gaps = with_previous(polls, ["source"], "ingestion_ts", ["ingestion_ts"], hot_rows=hot_rows)
    gap = _seconds("prev_ingestion_ts", "ingestion_ts")
    goes_on = F.coalesce(gap < break_s, F.lit(False))
    marked = gaps.select("source", "ingestion_ts", F.when(goes_on, gap).alias("gap"), F.when(~goes_on, F.col("ingestion_ts")).alias("start"))
    sessions = carry_forward(marked, ["source"], "ingestion_ts", "start", "session_start", hot_rows=hot_rows).groupBy("source", "session_start").agg(
        F.max("ingestion_ts").alias("session_end"), F.count(F.lit(1)).alias("polls"), F.max("gap").alias("longest_gap_s")
    )
    following = with_previous(materialize(sessions, "sessions"), ["source"], "session_start", ["session_start"], ascending=False, prefix="next_", hot_rows=hot_rows)
    return following.select(
        "source", "session_start", "session_end", "polls", "longest_gap_s", _seconds("session_end", "next_session_start").alias("silence_s")
    )


def _ranges(first: Column, end: Column, levels: int) -> Column:
    """Ranges of doubling length that together cover the numbers from ``first`` to before ``end``: two a level at most."""
    def at(level: Column) -> Column:
        size = F.pow(F.lit(2), level)
        low, high = F.ceil(first / size), F.floor(end / size)
        odd = F.pmod(low, F.lit(2))
        left = F.when((odd == 1) & (low < high), low)
        right = F.when((F.pmod(high, F.lit(2)) == 1) & (low + odd < high), high - 1)
        return F.transform(F.filter(F.array(left, right), lambda x: x.isNotNull()), lambda x: F.struct(level.alias("level"), x.cast("bigint").alias("nth")))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at))


def concurrent_runs(runs: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """For each run the number of others that it overlaps, and the most runs open at one moment of it.

    A run is open from ``start_ts`` to ``end_ts``, both included; without an end it stays open, and
    one that ends before it starts is open at its start only.  Runs that overlap are counted by the
    starts and ends before a moment.  The number of open runs only grows when one starts, so the
    greatest is found among the starts in the run's time, from the greatest of few ranges of them.
    """
    start = epoch_micros("start_ts")
    timed = runs.select("run_id", "start_ts", "end_ts", start.alias("s"), F.greatest(epoch_micros("end_ts"), start).alias("e"))
    horizon = timed.agg(F.max(F.greatest("s", F.coalesce("e", "s")))).first()[0]
    timed = materialize(timed.select("run_id", "start_ts", "end_ts", "s", F.when(F.col("end_ts").isNull(), F.lit(horizon)).otherwise(F.col("e")).alias("e")), "runs")
    none = F.lit(0)
    event = lambda kind, at, starts, ends: F.struct(
        F.lit(kind).alias("kind"), at.cast("bigint").alias("at"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))
    # What counts (a start, an end) and what asks for the counts before a moment.
    events = F.explode(F.array(
        event("start", F.col("s"), 1, 0), event("end", F.col("e"), 0, 1), event("after_start", F.col("s") + 1, 0, 0), event("after_end", F.col("e") + 1, 0, 0),
    ))
    rows = timed.select("run_id", none.alias("all"), events.alias("x")).select("run_id", "all", "x.*")
    counted = sum_before(rows, ["all"], "at", "starts", "begun", hot_rows)
    counted = sum_before(counted, ["all"], "at", "ends", "over", hot_rows)
    of = lambda kind, column: F.max(F.when(F.col("kind") == kind, F.col(column)))
    facts = materialize(counted.groupBy("run_id").agg(
        of("start", "begun").alias("first"), of("start", "over").alias("over"), of("after_start", "begun").alias("begun"), of("after_end", "begun").alias("end"),
    ), "run_counts")
    levels = facts.count().bit_length()
    # Runs that start together share a number of open runs, so any order among them will do.
    opened = facts.groupBy("first").agg(F.max(F.col("begun") - F.col("over")).alias("open"))
    upward = F.explode(F.transform(F.sequence(F.lit(0), F.lit(levels)), lambda level: F.struct(
        level.alias("level"), F.floor(F.col("first") / F.pow(F.lit(2), level)).cast("bigint").alias("nth"))))
    greatest = opened.select("open", upward.alias("x")).groupBy("x.level", "x.nth").agg(F.max("open").alias("open"))
    asked = facts.select("run_id", F.explode(_ranges(F.col("first"), F.col("end"), levels)).alias("x")).select("run_id", "x.*")
    most = asked.join(greatest, ["level", "nth"]).groupBy("run_id").agg(F.max("open").alias("max_open"))
    return timed.join(facts, "run_id").join(most, "run_id").select(
        "run_id", "start_ts", "end_ts", (F.col("end") - F.col("over") - 1).alias("overlapping_runs"), F.col("max_open").cast("bigint").alias("max_open")
    )
