"""Flattening, checking and typing of bronze page payloads.

Each envelope's ``data`` is parsed once as ``array<map<string,string>>``.
Page-level checks (missing keys, measures that do not convert) run as
higher-order functions over that array, so classifying a page needs no
explode and no shuffle; only accepted pages are exploded into rows.

Page defects, first applicable wins: ``unparseable`` (not JSON),
``not_array`` (JSON but not an array), ``missing_key`` (an element lacks a
required key), ``bad_value`` (a measure is text that is not a number).  An
empty array is no defect.  A batch (one ``object_key``) with any defective
page is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.jsontext import (
    BARE_NAN_TEXT, is_json, measure_converts, measure_value, missing_keys, parse_assets,
)
from marketflow.functions.timefmt import calendar_date, parse_iso
from marketflow.operators.fetch import last_responses, page_outcome
from marketflow.operators.pick import lowest_page_per_key
from marketflow.schemas import MARKETS_SOURCE, MEASURE_COLUMNS, REQUIRED_ASSET_KEYS, SNAPSHOT_COLUMNS
from marketflow.sources.tables import materialize

BATCH = "object_key"
FIELD_OF_KEY = {"id": "coin_id"}


def distinct_envelopes(bronze: DataFrame) -> DataFrame:
    """Envelope rows equal in (object_key, page_number) are copies; keep one."""
    return bronze.dropDuplicates([BATCH, "page_number"])


def read_envelopes(bronze: DataFrame) -> DataFrame:
    """Landed envelopes with the timestamp text parsed (an error if it does not parse) and its date."""
    ts = parse_iso("ingestion_ts")
    return bronze.select(
        BATCH, "landed_ts", "page_number", ts.alias("ingestion_ts"), calendar_date(ts).alias("ingestion_date"),
        "source", "data",
    )


def _element_missing(x):
    return missing_keys(x, REQUIRED_ASSET_KEYS)


def _element_bad(x):
    return F.exists(F.array(*[~measure_converts(x[m]) & F.map_contains_key(x, m) for m in MEASURE_COLUMNS]), lambda b: b)


def with_page_checks(envelopes: DataFrame) -> DataFrame:
    """Add ``_assets`` (parsed array or null), ``n_assets`` and ``defect`` (null when the page is fine).

    The payload is parsed once; whether it is JSON at all is only asked for the rare pages that
    are no array.
    """
    out = envelopes.withColumn("_assets", parse_assets("data"))
    parsed = F.col("_assets").isNotNull()
    out = out.withColumn("n_assets", F.when(parsed, F.size("_assets")))
    defect = (
        F.when(~parsed, F.when(is_json("data"), F.lit("not_array")).otherwise(F.lit("unparseable")))
        .when(F.exists("_assets", lambda x: F.size(_element_missing(x)) > 0), F.lit("missing_key"))
        .when(F.exists("_assets", _element_bad), F.lit("bad_value"))
    )
    return out.withColumn("defect", defect)


def unparsed_pages(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose data is not a JSON array: reported, never silently dropped."""
    checked = with_page_checks(distinct_envelopes(envelopes))
    return checked.filter(F.col("_assets").isNull()).select(
        BATCH, "page_number", F.col("defect").alias("reason")
    )


def elements(envelopes: DataFrame) -> DataFrame:
    """One row per asset object of every array page: position (1-based) and the object as a map."""
    parsed = distinct_envelopes(envelopes).withColumn("_assets", parse_assets("data")).filter(F.col("_assets").isNotNull())
    return parsed.select(
        BATCH, "page_number", "ingestion_ts", "source",
        F.posexplode("_assets").alias("_pos", "obj"),
    ).withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")


def _text(raw):
    """Field text: bare NaN reads back as its token."""
    return F.when(raw == F.lit(BARE_NAN_TEXT), F.lit("NaN")).otherwise(raw)


def flatten(envelopes: DataFrame) -> DataFrame:
    """Element rows with page number, timestamp text, source and the id as text."""
    return elements(envelopes).select(
        BATCH, "page_number", "position", "ingestion_ts", "source", _text(F.col("obj")["id"]).alias("coin_id")
    )


def asset_fields(envelopes: DataFrame) -> DataFrame:
    """The six required fields of each element as text, plus the required keys it lacks."""
    e = elements(envelopes)
    fields = [_text(F.col("obj")[k]).alias(FIELD_OF_KEY.get(k, k)) for k in REQUIRED_ASSET_KEYS]
    return e.select(BATCH, "page_number", "position", *fields, _element_missing(F.col("obj")).alias("missing"))


def missing_key_elements(envelopes: DataFrame) -> DataFrame:
    """Elements lacking a required key; an explicit null is present."""
    f = asset_fields(envelopes)
    return f.filter(F.size("missing") > 0).select(BATCH, "page_number", "position", "missing")


def type_errors(envelopes: DataFrame) -> DataFrame:
    """One row per (element, measure) whose present, non-null value cannot become a double."""
    e = elements(envelopes)
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("field"), F.col("obj")[m].alias("raw")) for m in MEASURE_COLUMNS]))
    c = e.select(BATCH, "page_number", "position", cells.alias("c"))
    bad = c.filter(F.col("c.raw").isNotNull() & ~measure_converts(F.col("c.raw")))
    return bad.select(BATCH, "page_number", "position", F.col("c.field").alias("field"), F.col("c.raw").alias("raw_value"))


def typed_rows(e: DataFrame, *more: str) -> DataFrame:
    """Stage rows from element rows: strings as given, measures as doubles, timestamp parsed; then the ``more`` columns."""
    obj = F.col("obj")
    return e.select(
        obj["id"].alias("coin_id"), obj["symbol"].alias("symbol"), obj["name"].alias("name"),
        *[measure_value(obj[m]).alias(m) for m in MEASURE_COLUMNS],
        F.col("page_number").cast("int").alias("page_number"),
        parse_iso("ingestion_ts").alias("ingestion_ts"),
        "source", *more,
    )


def element_defect(obj) -> F.Column:
    return F.when(F.size(_element_missing(obj)) > 0, F.lit("missing_key")).when(_element_bad(obj), F.lit("bad_value"))


def enforce_types(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of every well-formed element, and the removed elements with their defect."""
    e = elements(envelopes).withColumn("_defect", element_defect(F.col("obj")))
    good = typed_rows(e.filter(F.col("_defect").isNull()))
    removed = e.filter(F.col("_defect").isNotNull()).select(BATCH, "page_number", "position", F.col("_defect").alias("defect"))
    return good, removed


def batch_defects(envelopes: DataFrame) -> DataFrame:
    """Per batch with a defective page: its time, lowest defective page, that page's defect, defect count."""
    checked = with_page_checks(distinct_envelopes(envelopes)).drop("_assets", "data")
    return _first_defects(checked.withColumn("ingestion_ts", parse_iso("ingestion_ts")))


def _first_defects(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("defect").isNotNull()).groupBy(BATCH).agg(
        F.min("ingestion_ts").alias("ingestion_ts"),
        F.min(F.struct("page_number", "defect")).alias("_first"),
        F.count(F.lit(1)).alias("defect_pages"),
    ).select(BATCH, "ingestion_ts", F.col("_first.page_number").alias("page_number"),
             F.col("_first.defect").alias("reason"), "defect_pages")


def judged_pages(envelopes: DataFrame) -> DataFrame:
    """Distinct envelopes with their checks and ``rejected``: whether any page of their batch is defective.

    The raw text is shuffled by batch once; copies are dropped, pages parsed and batches judged
    where they then are.  A batch is as small as one run's pages.
    """
    checked = with_page_checks(distinct_envelopes(envelopes.repartition(BATCH)))
    return checked.withColumn("rejected", F.max(F.col("defect").isNotNull()).over(Window.partitionBy(BATCH)))


def typed_batches(envelopes: DataFrame) -> DataFrame:
    """Everything a load needs from the payloads, read once and stored as a scratch table.

    One row per asset of the accepted batches (``is_asset``), and one per page that brings none,
    with its ``defect`` if it has one.
    """
    assets = F.explode_outer(F.when(~F.col("rejected"), F.col("_assets")))
    pages = judged_pages(envelopes).select(BATCH, "page_number", "ingestion_ts", "source", "defect", assets.alias("obj"))
    return materialize(typed_rows(pages.withColumn("is_asset", F.col("obj").isNotNull()), BATCH, "defect", "is_asset"), "typed_batches")


def accepted_batches(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage rows of batches without any page defect, and the rejected batches with their reason."""
    typed = typed_batches(envelopes)
    return typed.filter("is_asset").select(*SNAPSHOT_COLUMNS), _first_defects(typed)


def _number(raw) -> F.Column:
    return F.when(measure_converts(raw), measure_value(raw))


def _nested(raw, opening: str, kind: str) -> F.Column:
    """A nested value, which arrives as JSON text; null if it is of another kind."""
    return F.when(raw.startswith(opening), F.from_json(raw, kind))


def extra_fields(envelopes: DataFrame) -> DataFrame:
    """Fields of the accepted assets that the history doesn't keep, one row per asset and snapshot time.

    Of an asset served on several pages the lowest page counts.  A value that is absent or of an
    unexpected kind is null, since the source may change these fields at will.
    """
    rows = judged_pages(envelopes).filter(~F.col("rejected")).select(
        parse_iso("ingestion_ts").alias("ingestion_ts"), "page_number", F.explode("_assets").alias("obj")
    ).filter(F.col("obj")["id"].isNotNull())
    obj = F.col("obj")
    rows = rows.withColumn("supply", _nested(obj["supply"], "{", "map<string,string>"))
    fields = rows.select(
        obj["id"].alias("coin_id"), "ingestion_ts", "page_number",
        *[_number(obj[c]).alias(c) for c in ("high_24h", "low_24h", "change_pct_24h")],
        *[_number(F.col("supply")[c]).alias(f"{c}_supply") for c in ("circulating", "total", "max")],
        F.filter(_nested(obj["tags"], "[", "array<string>"), lambda x: x.isNotNull()).alias("tags"),
    )
    return lowest_page_per_key(fields).drop("page_number")


def tag_totals(envelopes: DataFrame) -> DataFrame:
    """Per snapshot time and tag of the accepted batches: assets with the tag, their market cap, and its share of all.

    Of an asset served on several pages the lowest page counts.
    """
    rows = judged_pages(envelopes).filter(~F.col("rejected")).select(
        parse_iso("ingestion_ts").alias("ingestion_ts"), "page_number", F.explode("_assets").alias("obj")
    )
    obj = F.col("obj")
    tags = F.array_distinct(F.filter(_nested(obj["tags"], "[", "array<string>"), lambda x: x.isNotNull()))
    assets = rows.select(obj["id"].alias("coin_id"), "ingestion_ts", "page_number", measure_value(obj["market_cap"]).alias("market_cap"), tags.alias("tags"))
    assets = materialize(lowest_page_per_key(assets.filter(F.col("coin_id").isNotNull())), "tagged_assets")
    market = assets.groupBy("ingestion_ts").agg(F.sum("market_cap").alias("_market"))
    tagged = assets.select("ingestion_ts", "market_cap", F.explode("tags").alias("tag")).groupBy("ingestion_ts", "tag").agg(
        F.count(F.lit(1)).alias("assets"), F.sum("market_cap").alias("total_market_cap")
    )
    share = F.try_divide("total_market_cap", "_market")
    return tagged.join(market, "ingestion_ts").select("ingestion_ts", "tag", "assets", "total_market_cap", share.alias("market_cap_share"))


def key_drift(envelopes: DataFrame) -> DataFrame:
    """Per day and top-level key: objects carrying it, how many hold JSON null, and whether it is required."""
    e = elements(envelopes).withColumn("ingestion_date", calendar_date(parse_iso("ingestion_ts")))
    kv = e.select("ingestion_date", F.explode("obj").alias("key_name", "value"))
    out = kv.groupBy("ingestion_date", "key_name").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
    )
    return out.withColumn("required", F.col("key_name").isin(*REQUIRED_ASSET_KEYS))


def checked_pages(attempts: DataFrame) -> DataFrame:
    """Every page's outcome with its parsed assets and their first defect, from a single reading of its text."""
    read = F.when(F.col("status_code") < 400, F.col("body"))
    pages = with_page_checks(last_responses(attempts).withColumn("data", read))
    shape = F.when(F.col("n_assets") > 0, F.lit("accepted")).when(F.col("n_assets") == 0, F.lit("empty")).otherwise(F.lit("not_array"))
    outcome = page_outcome(shape)
    return pages.select(
        "run_id", "page_number", "batch_ts", "attempts", F.col("status_code").alias("final_status"), outcome.alias("outcome"), "body",
        F.when(outcome == "accepted", F.col("_assets")).alias("assets"), F.when(outcome == "accepted", F.col("defect")).alias("defect"),
    )


def loadable_rows(pages: DataFrame) -> DataFrame:
    """Typed rows of the runs whose pages are all accepted and without a defect."""
    sound = pages.groupBy("run_id").agg(F.bool_and((F.col("outcome") == "accepted") & F.col("defect").isNull()).alias("sound")).filter("sound")
    assets = pages.join(sound, "run_id", "left_semi").select(
        "page_number", F.col("batch_ts").cast("string").alias("ingestion_ts"), F.lit(MARKETS_SOURCE).alias("source"), F.explode("assets").alias("obj")
    )
    return typed_rows(assets)


def defective_runs(pages: DataFrame) -> DataFrame:
    """Fully accepted runs with a defective page: its number, the reason and the number of such pages."""
    runs = pages.groupBy("run_id").agg(
        F.max("batch_ts").alias("ingestion_ts"), F.bool_and(F.col("outcome") == "accepted").alias("accepted"),
        F.min(F.when(F.col("defect").isNotNull(), F.struct("page_number", "defect"))).alias("first"), F.count("defect").alias("defect_pages"),
    )
    return runs.filter(F.col("accepted") & (F.col("defect_pages") > 0)).select(
        "run_id", "ingestion_ts", "first.page_number", F.col("first.defect").alias("reason"), "defect_pages"
    )


def run_report(pages: DataFrame, history: DataFrame) -> DataFrame:
    """Per fetched run: the step that stops it, the pages at fault, and the keys it brings to the history.

    ``pages`` are stored :func:`checked_pages`.  A run stops at ``extract`` when a page is not
    accepted, else at ``transform`` when a page holds a defective element.
    """
    accepted = F.col("outcome") == "accepted"
    defective = F.col("defect").isNotNull()
    at_fault = lambda bad: F.sort_array(F.collect_set(F.when(bad, F.col("page_number"))))
    runs = pages.groupBy("run_id").agg(
        F.max("batch_ts").alias("batch_ts"), at_fault(~accepted).alias("_missing"), at_fault(defective).alias("_defective"),
        F.min(F.when(~accepted, F.struct("page_number", "outcome")))["outcome"].alias("_outcome"),
    )
    extract, transform = F.size("_missing") > 0, F.size("_defective") > 0
    runs = runs.select(
        "run_id", "batch_ts",
        F.when(extract, F.lit("extract")).when(transform, F.lit("transform")).alias("failed_step"),
        F.when(extract, F.col("_missing")).otherwise(F.col("_defective")).alias("failed_pages"),
        F.when(extract, F.col("_outcome")).when(transform, F.lit("bad_asset")).alias("reason"),
    )
    loaded = runs.filter(F.col("failed_step").isNull()).select("run_id")
    assets = pages.join(loaded, "run_id", "left_semi").select("run_id", F.col("batch_ts").alias("ingestion_ts"), F.explode("assets").alias("obj"))
    keys = assets.groupBy("run_id", "ingestion_ts", F.col("obj")["id"].alias("coin_id")).agg(F.count(F.lit(1)).alias("_n"))
    held = history.select("coin_id", "ingestion_ts").join(keys, ["coin_id", "ingestion_ts"], "left_semi").distinct()
    keys = keys.join(held.withColumn("_held", F.lit(True)), ["coin_id", "ingestion_ts"], "left")
    named = F.col("coin_id").isNotNull()
    brought = keys.groupBy("run_id").agg(
        F.count(F.when(named & F.col("_held").isNull(), 1)).alias("new_keys"),
        F.count(F.when(named & F.col("_held"), 1)).alias("updated_keys"),
        F.coalesce(F.sum(F.when(~named, F.col("_n"))), F.lit(0)).alias("null_ids"),
    )
    return runs.join(brought, "run_id", "left")
