"""Jobs over landed bronze envelopes: reading, flattening, checking, typing, replaying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import bronze_audit, payload
from marketflow.plans.load_jobs import bootstrap_history, load_into_history
from marketflow.schemas import SNAPSHOT_COLUMNS
from marketflow.session import fresh_dir
from marketflow.sources import tables

SMOKE_ROW = (4, "appended by the check job")


def _bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.read_table(spark, sf_dir, "bronze_envelopes")


def read_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    return payload.read_envelopes(_bronze(spark, sf_dir))


def flatten_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Element rows of every array page; pages that are not arrays go to a report folder."""
    env = _bronze(spark, sf_dir)
    payload.unparsed_pages(env).write.mode("overwrite").parquet(f"{fresh_dir(spark, 'flatten')}/unparsed_pages")
    return payload.flatten(env)


def select_asset_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    return payload.asset_fields(_bronze(spark, sf_dir))


def payload_missing_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return payload.missing_key_elements(_bronze(spark, sf_dir))


def payload_type_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return payload.type_errors(_bronze(spark, sf_dir))


def enforce_snapshot_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed rows of every well-formed element; removed elements are reported with their defect."""
    good, removed = payload.enforce_types(_bronze(spark, sf_dir))
    removed.write.mode("overwrite").parquet(f"{fresh_dir(spark, 'typing')}/removed_elements")
    return good.select(*SNAPSHOT_COLUMNS)


def rejected_bronze_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return payload.batch_defects(_bronze(spark, sf_dir))


def bronze_to_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type every accepted batch, quarantine rejected ones, replace the stage, and return the stage."""
    run = fresh_dir(spark, "bronze_to_stage")
    rows, rejected = payload.accepted_batches(_bronze(spark, sf_dir))
    rejected.select(payload.BATCH, "reason").write.mode("overwrite").parquet(f"{run}/quarantine")
    stage = tables.write_stage(rows, f"{run}/stage")
    return spark.read.parquet(stage).select(*SNAPSHOT_COLUMNS)


def payload_key_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    return payload.key_drift(_bronze(spark, sf_dir))


def backfill_payload_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily range, supply and tags of every landed asset, keyed like the history, which never kept them."""
    return payload.extra_fields(_bronze(spark, sf_dir))


def tag_totals_per_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assets and market cap of every category, by landed run."""
    return payload.tag_totals(_bronze(spark, sf_dir))


def late_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bronze_audit.late_batches(_bronze(spark, sf_dir))


def bronze_silver_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bronze_audit.reconciliation(_bronze(spark, sf_dir), tables.read_table(spark, sf_dir, "market_history"))


def replay_into(spark: SparkSession, bronze: DataFrame, history_path: str, run: str) -> None:
    """Merge every accepted batch into the history at once, so batch order cannot matter."""
    rows, rejected = payload.accepted_batches(bronze)
    rejected.select(payload.BATCH, "reason").write.mode("append").parquet(f"{run}/quarantine_batches")
    load_into_history(spark, history_path, rows, f"{run}/quarantine_rows")


def replay_bronze_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the day-partitioned history from every bronze batch; return the whole history."""
    run = fresh_dir(spark, "replay")
    path = bootstrap_history(spark, sf_dir)
    replay_into(spark, _bronze(spark, sf_dir), path, run)
    return tables.read_history(spark, path)


def resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Status of every bronze batch against the history; pending and partial batches are then loaded.

    The returned status is the one found before loading, which is what a
    restart acts on.
    """
    run = fresh_dir(spark, "resume")
    path = bootstrap_history(spark, sf_dir)
    typed = payload.typed_batches(_bronze(spark, sf_dir))
    status = tables.materialize(bronze_audit.load_status(typed, tables.read_history(spark, path)), "load_status")
    todo = status.filter(F.col("status").isin("pending", "partial")).select(payload.BATCH)
    load_into_history(spark, path, typed.filter("is_asset").join(todo, payload.BATCH, "left_semi"), f"{run}/quarantine")
    return status


def smoke_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the connectivity table into a catalog table, append one literal row, return the table."""
    location = f"{fresh_dir(spark, 'lake_smoke')}/lake_smoke"
    name = "dev_lake.lake_smoke"
    tables.ensure_schema(spark, "dev_lake")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} (id INT, message STRING) USING parquet LOCATION '{location}'")
    tables.append_rows(spark, name, tables.read_table(spark, sf_dir, "lake_smoke").select("id", "message"))
    tables.append_rows(spark, name, spark.createDataFrame([SMOKE_ROW], "id int, message string"))
    return spark.table(name)


SMOKE_APPEND_SQL = f"SELECT id, message FROM lake_smoke UNION ALL SELECT {SMOKE_ROW[0]}, '{SMOKE_ROW[1]}'"

# ---- reference SQL (DuckDB) over the input tables ---------------------------

READ_BRONZE_SQL = """
SELECT object_key, landed_ts, page_number, CAST(ingestion_ts AS TIMESTAMP) AS ingestion_ts,
       CAST(CAST(ingestion_ts AS TIMESTAMP) AS DATE) AS ingestion_date, source, data
FROM bronze_envelopes
"""

LATE_BATCHES_SQL = """
WITH b AS (SELECT object_key, min(CAST(ingestion_ts AS TIMESTAMP)) AS ingestion_ts, min(landed_ts) AS landed_ts
           FROM bronze_envelopes GROUP BY 1),
n AS (SELECT x.object_key, count(*) AS newer_landed_before FROM b x JOIN b y
        ON y.ingestion_ts > x.ingestion_ts AND y.landed_ts < x.landed_ts GROUP BY 1)
SELECT b.object_key, b.ingestion_ts, b.landed_ts,
       CAST(floor((epoch_us(b.landed_ts) - epoch_us(b.ingestion_ts)) / 1000000) AS BIGINT) AS delay_seconds,
       n.newer_landed_before
FROM b JOIN n USING (object_key)
"""

BRONZE_SILVER_RECONCILIATION_SQL = """
WITH e0 AS (SELECT DISTINCT ON (object_key, page_number) * FROM bronze_envelopes),
e AS (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM e0),
e2 AS (SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN j END AS arr FROM e),
p AS (SELECT object_key, min(CAST(ingestion_ts AS TIMESTAMP)) AS ts, count(DISTINCT page_number) AS pages,
             count(*) FILTER (WHERE arr IS NULL) AS bad_pages,
             coalesce(sum(json_array_length(arr)), 0) AS bronze_assets
      FROM e2 GROUP BY 1),
h AS (SELECT ingestion_ts, count(*) AS n FROM market_history WHERE source <> 'ticker_poll' GROUP BY 1)
SELECT object_key, ts AS ingestion_ts, pages, bad_pages, CAST(bronze_assets AS BIGINT) AS bronze_assets,
       coalesce(h.n, 0) AS history_rows,
       CASE WHEN coalesce(h.n, 0) = 0 THEN 'missing' WHEN h.n = bronze_assets THEN 'match' ELSE 'differs' END AS status
FROM p LEFT JOIN h ON h.ingestion_ts = p.ts
"""

_REQUIRED = ["id", "symbol", "name", "current_price", "market_cap", "total_volume"]
_MEASURES = ["current_price", "market_cap", "total_volume"]
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _bad_measure(m: str) -> str:
    t = f"json_type(v, '$.{m}')"
    s = f"trim(json_extract_string(v, '$.{m}'))"
    return (f"(CASE WHEN {t} IS NULL OR {t} IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN false "
            f"WHEN {t} = 'VARCHAR' THEN NOT (regexp_matches({s}, '{_NUM}') OR lower({s}) = 'nan') ELSE true END)")


def _measure(m: str) -> str:
    t = f"json_type(v, '$.{m}')"
    s = f"trim(json_extract_string(v, '$.{m}'))"
    d = f"CAST(json_extract(v, '$.{m}') AS DOUBLE)"
    return (f"CASE WHEN {t} = 'VARCHAR' THEN CASE WHEN lower({s}) = 'nan' THEN NULL ELSE CAST({s} AS DOUBLE) END "
            f"WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CASE WHEN isnan({d}) THEN NULL ELSE {d} END END "
            f"AS {m}")


_MISSING = "list_filter([" + ", ".join(f"'{k}'" for k in _REQUIRED) + "], lambda k: NOT coalesce(json_exists(v, '$.' || k), false))"

# Pages and their elements: distinct envelopes, JSON validity, array shape, one row per element.
_ELEMENTS = f"""
e0 AS (SELECT DISTINCT ON (object_key, page_number) * FROM bronze_envelopes),
e1 AS (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM e0),
e2 AS (SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN j END AS arr FROM e1),
el AS (SELECT e2.object_key, e2.page_number, e2.ingestion_ts, e2.source, CAST(x.key AS INTEGER) + 1 AS position,
              x.value AS v, x.type AS vtype
       FROM e2, json_each(e2.arr) AS x),
ef AS (SELECT *, CASE WHEN vtype = 'OBJECT' THEN {_MISSING} ELSE {_REQUIRED!r}::VARCHAR[] END AS missing,
              {" OR ".join(_bad_measure(m) for m in _MEASURES)} AS bad FROM el),
pd AS (SELECT e2.object_key, e2.page_number, e2.ingestion_ts,
              CASE WHEN e2.j IS NULL THEN 'unparseable' WHEN e2.arr IS NULL THEN 'not_array'
                   WHEN bool_or(len(ef.missing) > 0) THEN 'missing_key'
                   WHEN bool_or(ef.bad) THEN 'bad_value' END AS defect
       FROM e2 LEFT JOIN ef ON ef.object_key = e2.object_key AND ef.page_number = e2.page_number
       GROUP BY e2.object_key, e2.page_number, e2.ingestion_ts, e2.j, e2.arr),
rejected AS (SELECT DISTINCT object_key FROM pd WHERE defect IS NOT NULL),
typed AS (SELECT object_key, json_extract_string(v, '$.id') AS coin_id, json_extract_string(v, '$.symbol') AS symbol,
                 json_extract_string(v, '$.name') AS name, {", ".join(_measure(m) for m in _MEASURES)},
                 page_number, CAST(ingestion_ts AS TIMESTAMP) AS ingestion_ts, source
          FROM ef WHERE object_key NOT IN (SELECT object_key FROM rejected))
"""

_SNAPSHOT = "coin_id, symbol, name, current_price, market_cap, total_volume, page_number, ingestion_ts, source"

FLATTEN_PAYLOADS_SQL = f"""
WITH {_ELEMENTS}
SELECT object_key, page_number, position, ingestion_ts, source, json_extract_string(v, '$.id') AS coin_id FROM el
"""

PAYLOAD_MISSING_KEYS_SQL = f"""
WITH {_ELEMENTS}
SELECT object_key, page_number, position, missing FROM ef WHERE len(missing) > 0
"""

ENFORCE_SNAPSHOT_TYPES_SQL = f"""
WITH {_ELEMENTS}
SELECT json_extract_string(v, '$.id') AS coin_id, json_extract_string(v, '$.symbol') AS symbol,
       json_extract_string(v, '$.name') AS name, {", ".join(_measure(m) for m in _MEASURES)},
       page_number, CAST(ingestion_ts AS TIMESTAMP) AS ingestion_ts, source
FROM ef WHERE len(missing) = 0 AND NOT bad
"""

REJECTED_BRONZE_BATCHES_SQL = f"""
WITH {_ELEMENTS},
d AS (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY page_number) AS r,
             count(*) OVER (PARTITION BY object_key) AS n FROM pd WHERE defect IS NOT NULL)
SELECT d.object_key, t.ts AS ingestion_ts, d.page_number, d.defect AS reason, d.n AS defect_pages
FROM d JOIN (SELECT object_key, min(CAST(ingestion_ts AS TIMESTAMP)) AS ts FROM e0 GROUP BY 1) t USING (object_key)
WHERE d.r = 1
"""

BRONZE_TO_STAGE_SQL = f"""
WITH {_ELEMENTS}
SELECT {_SNAPSHOT} FROM typed
"""



def _number(path: str, name: str) -> str:
    value = f"trim(json_extract_string(v, '{path}'))"
    return (f"CASE WHEN json_type(v, '{path}') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') AND regexp_matches({value}, '{_NUM}') "
            f"THEN CAST({value} AS DOUBLE) END AS {name}")


BACKFILL_PAYLOAD_FIELDS_SQL = f"""
WITH {_ELEMENTS}
SELECT json_extract_string(v, '$.id') AS coin_id, CAST(ingestion_ts AS TIMESTAMP) AS ingestion_ts,
       {", ".join(_number(f"$.{c}", c) for c in ["high_24h", "low_24h", "change_pct_24h"])},
       {", ".join(_number(f"$.supply.{c}", f"{c}_supply") for c in ["circulating", "total", "max"])},
       CASE WHEN json_type(v, '$.tags') = 'ARRAY' THEN CAST(json_extract(v, '$.tags') AS VARCHAR[]) END AS tags
FROM ef WHERE object_key NOT IN (SELECT object_key FROM rejected) AND json_extract_string(v, '$.id') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY json_extract_string(v, '$.id'), ingestion_ts ORDER BY page_number) = 1
"""

TAG_TOTALS_PER_RUN_SQL = f"""
WITH {_ELEMENTS},
a AS (SELECT CAST(ingestion_ts AS TIMESTAMP) AS ts, {_number("$.market_cap", "cap")},
             CASE WHEN json_type(v, '$.tags') = 'ARRAY' THEN list_distinct(CAST(json_extract(v, '$.tags') AS VARCHAR[])) END AS tags
      FROM ef WHERE object_key NOT IN (SELECT object_key FROM rejected) AND json_extract_string(v, '$.id') IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY json_extract_string(v, '$.id'), ingestion_ts ORDER BY page_number) = 1),
m AS (SELECT ts, sum(cap) AS market FROM a GROUP BY 1),
t AS (SELECT ts, tag, count(*) AS assets, sum(cap) AS total FROM (SELECT ts, cap, unnest(tags) AS tag FROM a) GROUP BY 1, 2)
SELECT ts AS ingestion_ts, tag, assets, total AS total_market_cap, CASE WHEN market <> 0 THEN total / market END AS market_cap_share FROM t JOIN m USING (ts)
"""

PAYLOAD_KEY_DRIFT_SQL = f"""
WITH {_ELEMENTS},
kv AS (SELECT CAST(CAST(ingestion_ts AS TIMESTAMP) AS DATE) AS ingestion_date, k AS key_name,
              json_type(v, '$."' || k || '"') = 'NULL' AS is_null
       FROM ef, unnest(json_keys(v)) AS u(k) WHERE vtype = 'OBJECT')
SELECT ingestion_date, key_name, count(*) AS objects, count(*) FILTER (WHERE is_null) AS null_values,
       key_name IN ({", ".join(f"'{k}'" for k in _REQUIRED)}) AS required
FROM kv GROUP BY 1, 2
"""

REPLAY_BRONZE_HISTORY_SQL = f"""
WITH {_ELEMENTS},
kept AS (SELECT * EXCLUDE (k) FROM (
           SELECT *, row_number() OVER (PARTITION BY coin_id, ingestion_ts ORDER BY page_number) AS k
           FROM typed WHERE coin_id IS NOT NULL) WHERE k = 1)
SELECT h.coin_id,
       CASE WHEN k.coin_id IS NOT NULL THEN k.symbol ELSE h.symbol END AS symbol,
       CASE WHEN k.coin_id IS NOT NULL THEN k.name ELSE h.name END AS name,
       CASE WHEN k.coin_id IS NOT NULL THEN k.current_price ELSE h.current_price END AS current_price,
       CASE WHEN k.coin_id IS NOT NULL THEN k.market_cap ELSE h.market_cap END AS market_cap,
       CASE WHEN k.coin_id IS NOT NULL THEN k.total_volume ELSE h.total_volume END AS total_volume,
       CASE WHEN k.coin_id IS NOT NULL THEN k.page_number ELSE h.page_number END AS page_number,
       h.ingestion_ts,
       CASE WHEN k.coin_id IS NOT NULL THEN k.source ELSE h.source END AS source
FROM market_history h LEFT JOIN kept k ON h.coin_id = k.coin_id AND h.ingestion_ts = k.ingestion_ts
UNION ALL
SELECT {_SNAPSHOT} FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM market_history h WHERE h.coin_id = k.coin_id AND h.ingestion_ts = k.ingestion_ts)
"""

RESUME_AFTER_STOP_SQL = f"""
WITH {_ELEMENTS},
t AS (SELECT object_key, min(CAST(ingestion_ts AS TIMESTAMP)) AS ts FROM e0 GROUP BY 1),
keys AS (SELECT DISTINCT object_key, coin_id, ingestion_ts FROM typed WHERE coin_id IS NOT NULL),
hk AS (SELECT DISTINCT coin_id, ingestion_ts FROM market_history WHERE coin_id IS NOT NULL),
c AS (SELECT keys.object_key, count(*) AS n, count(hk.coin_id) AS loaded FROM keys
      LEFT JOIN hk ON hk.coin_id = keys.coin_id AND hk.ingestion_ts = keys.ingestion_ts GROUP BY 1),
s AS (SELECT t.object_key, t.ts AS ingestion_ts, t.object_key NOT IN (SELECT object_key FROM rejected) AS accepted,
             c.n, c.loaded FROM t LEFT JOIN c USING (object_key)),
o AS (SELECT object_key, ingestion_ts, accepted,
             CASE WHEN accepted THEN coalesce(n, 0) END AS batch_keys,
             CASE WHEN accepted THEN coalesce(loaded, 0) END AS loaded_keys FROM s)
SELECT *, CASE WHEN NOT accepted THEN 'rejected' WHEN batch_keys = 0 THEN 'empty'
               WHEN loaded_keys = batch_keys THEN 'loaded' WHEN loaded_keys = 0 THEN 'pending' ELSE 'partial' END AS status
FROM o
"""

BRONZE_STREAM_TO_HISTORY_SQL = REPLAY_BRONZE_HISTORY_SQL
