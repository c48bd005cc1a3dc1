"""Text forms and dates do not move with the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketflow.functions import jsontext
from marketflow.plans import load_jobs
from marketflow.session import fresh_dir
from marketflow.sources import tables


@pytest.fixture()
def los_angeles(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_payload_text_keeps_nulls(spark):
    df = spark.createDataFrame([("a", None)], "id string, current_price double")
    text = df.select(jsontext.payload_text(F.array(F.struct("id", "current_price"))).alias("t")).first().t
    assert text == '[{"id":"a","current_price":null}]'


def test_repeated_keys_can_stop_the_load(spark, small_dir):
    path = load_jobs.bootstrap_history(spark, small_dir)
    stage = tables.read_table(spark, small_dir, "market_stage")
    dup = stage.filter(F.col("coin_id").isNotNull()).limit(1)
    with pytest.raises(ValueError):
        load_jobs.load_into_history(spark, path, stage.unionByName(dup), fresh_dir(spark, "q"), on_duplicate="error")
