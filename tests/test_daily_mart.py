"""The daily mart that follows loads by their changes equals a full rebuild."""

import datetime as dt
import random

import pytest
from marketflow.plans import daily_mart
from tests.oracle import assert_same_rows


def test_changes_of_the_load_equal_the_sql(spark, sf_dir):
    assert_same_rows(daily_mart.maintain_daily_mart(spark, sf_dir), daily_mart.MAINTAIN_DAILY_MART_SQL, sf_dir)


def batch(size):
    # Made-up snapshots on few keys, so that loads replace rows, peaks and huge values.
    value = lambda: random.choice([None, 0.0, 1.5, random.random() * 100, 1e15])
    return [
        (random.choice(["a", "b", "c", None]), "s", "n", value(), value(), value(), random.choice([1, 2]),
         dt.datetime(2024, 1, random.randint(1, 3), random.randint(0, 4)), "markets_api")
        for _ in range(size)
    ]


def close(one, two):
    return len(one) == len(two) and all(a[:2] == b[:2] and list(a[2:]) == [None if y is None else pytest.approx(y, rel=1e-9) for y in b[2:]] for a, b in zip(one, two))
