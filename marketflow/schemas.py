"""Column lists and Spark schemas shared by all layers."""

from pyspark.sql import types as T

# Silver history and stage: one row per asset per snapshot.
SNAPSHOT_COLUMNS = [
    "coin_id", "symbol", "name", "current_price", "market_cap", "total_volume",
    "page_number", "ingestion_ts", "source",
]
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("ingestion_ts", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
])
SNAPSHOT_DDL = (
    "coin_id STRING, symbol STRING, name STRING, current_price DOUBLE, market_cap DOUBLE, "
    "total_volume DOUBLE, page_number INT, ingestion_ts TIMESTAMP_NTZ, source STRING"
)

# Merge key of the history and the columns a matched key takes from the stage.
KEY_COLUMNS = ["coin_id", "ingestion_ts"]
VALUE_COLUMNS = ["symbol", "name", "current_price", "market_cap", "total_volume", "page_number", "source"]
MEASURE_COLUMNS = ["current_price", "market_cap", "total_volume"]

# Staging view: history without lineage columns, plus the calendar date.
STAGING_COLUMNS = [
    "coin_id", "symbol", "name", "current_price", "market_cap", "total_volume",
    "ingestion_ts", "ingestion_date",
]
# Latest mart: one row per asset.
LATEST_COLUMNS = [
    "coin_id", "symbol", "name", "current_price", "market_cap", "total_volume", "ingestion_ts",
]
DAILY_COLUMNS = ["coin_id", "ingestion_date", "avg_price", "max_market_cap", "total_volume"]

# Keys every asset object in a page payload must carry, in report order.
REQUIRED_ASSET_KEYS = ["id", "symbol", "name", "current_price", "market_cap", "total_volume"]

# Bronze envelope as landed: one row per page of a run.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("page_number", T.IntegerType()),
    T.StructField("ingestion_ts", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("data", T.StringType()),
])
# The landed envelope table also names the object and its arrival time.
LANDED_ENVELOPE_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("landed_ts", T.TimestampNTZType()),
    *ENVELOPE_SCHEMA.fields,
])

# One row per HTTP request attempt for a page.
FETCH_ATTEMPT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_ts", T.TimestampNTZType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_ts", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("transport_error", T.StringType()),
])

# Feed labels.
TICKER_SOURCE = "ticker_poll"
MARKETS_SOURCE = "markets_api"
