"""Compare two copies of the history by digests, reading rows only where these differ.

Each day of a copy is digested in parts, by the assets' ids; a digest doesn't depend on the order of
the rows.  Digests are stored with a stamp of the day's files, so a repeated comparison digests only
days whose files have changed.  Only parts with unequal digests are then compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.schemas import KEY_COLUMNS, SNAPSHOT_COLUMNS
from marketflow.session import child_names
from marketflow.sources.tables import DAY_COLUMN, materialize, read_days, touched_days

#: Parts of a day, so that few rows have to be compared for a small difference.
PARTS = 64
PART = [DAY_COLUMN, "part"]
DIGEST_SCHEMA = f"{DAY_COLUMN} date, stamp bigint, part int, n bigint, one decimal(38,0), two decimal(38,0)"


def file_stamps(spark: SparkSession, path: str) -> DataFrame:
    """Per day a number that changes with the names, sizes or times of its files; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(path)
    day = F.regexp_extract("path", rf"{DAY_COLUMN}=(\d{{4}}-\d\d-\d\d)/[^/]*$", 1).cast("date")
    facts = F.struct("path", "length", F.col("modificationTime").cast("double"))
    return files.groupBy(day.alias(DAY_COLUMN)).agg(F.xxhash64(F.sort_array(F.collect_list(facts))).alias("stamp"))


def _part() -> Column:
    return F.pmod(F.xxhash64("coin_id"), F.lit(PARTS)).cast("int")


def row_digests(history: DataFrame) -> DataFrame:
    """Per day and part the number of rows and two sums of row hashes."""
    # A hash passes over nulls, so it is also told where they are.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in SNAPSHOT_COLUMNS])
    hashed = lambda seed: F.sum(F.xxhash64(F.lit(seed), nulls, *SNAPSHOT_COLUMNS).cast("decimal(20,0)")).cast("decimal(38,0)")
    return history.groupBy(DAY_COLUMN, _part().alias("part")).agg(F.count(F.lit(1)).alias("n"), hashed(1).alias("one"), hashed(2).alias("two"))


def digests(spark: SparkSession, path: str, store: str) -> DataFrame:
    """The digests of a day-partitioned history; those of changed days are worked out and added to ``store``."""
    stamps = materialize(file_stamps(spark, path), "stamps")
    def stored() -> DataFrame:
        known = spark.read.schema(DIGEST_SCHEMA).parquet(store) if child_names(spark, store) else spark.createDataFrame([], DIGEST_SCHEMA)
        return known.join(stamps, [DAY_COLUMN, "stamp"], "left_semi")
    changed = touched_days(stamps.join(stored(), [DAY_COLUMN, "stamp"], "left_anti"))
    if changed:
        fresh = row_digests(read_days(spark, path, changed)).join(stamps, DAY_COLUMN)
        fresh.select("ingestion_date", "stamp", "part", "n", "one", "two").write.mode("append").parquet(store)
    return stored().drop("stamp").distinct()


def compare_copies(spark: SparkSession, path_a: str, path_b: str, stores: tuple[str, str]) -> DataFrame:
    """Keys under which two day-partitioned histories hold different rows, with the number of rows in each.

    All nine columns count, null equal to null; the order of rows doesn't matter, the number of equal
    rows does.  ``stores`` keep the digests of either copy between comparisons.
    """
    a, b = (digests(spark, path, store).withColumn("side", F.lit(side)) for side, (path, store) in enumerate(zip((path_a, path_b), stores, strict=True)))
    # A part is equal if both copies have it and agree on all figures.
    differing = materialize(a.union(b).groupBy(*PART, "n", "one", "two").agg(F.count_distinct("side").alias("sides")).where("sides = 1").select(*PART).distinct(), "differing")
    days = touched_days(differing)
    rows = [
        read_days(spark, path, days).withColumns({"part": _part(), "a": F.lit(in_a), "b": F.lit(1 - in_a)}).join(differing, PART, "left_semi")
        for path, in_a in ((path_a, 1), (path_b, 0))
    ]
    equal_rows = rows[0].unionByName(rows[1]).groupBy(*SNAPSHOT_COLUMNS).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    keys = equal_rows.groupBy(*KEY_COLUMNS).agg(F.sum("a").alias("rows_a"), F.sum("b").alias("rows_b"), F.bool_or(F.col("a") != F.col("b")).alias("differs"))
    status = F.when(F.col("rows_b") == 0, "only_a").when(F.col("rows_a") == 0, "only_b").otherwise("changed")
    return keys.where("differs").select(*KEY_COLUMNS, "rows_a", "rows_b", status.alias("status"))
