"""Alerts for assets that leave the feed, by micro-batches and against plain counting."""

import datetime as dt
import random

from marketflow.plans import bronze_jobs
from marketflow.streaming.exits import FEED_EXIT_ALERTS_SQL, feed_exit_alerts
from tests.oracle import assert_same_rows


def test_alerts_equal_the_sql(spark, sf_dir):
    assert_same_rows(feed_exit_alerts(spark, sf_dir), FEED_EXIT_ALERTS_SQL, sf_dir)


def test_tags_equal_the_sql(spark, sf_dir):
    assert_same_rows(bronze_jobs.tag_totals_per_run(spark, sf_dir), bronze_jobs.TAG_TOTALS_PER_RUN_SQL, sf_dir)
