"""The paged source with scripted answers and a replayed log: no network, no server."""

import datetime as dt
import json

import pytest
from marketflow.sources import tables
from marketflow.sources.http_pages import HttpApi, LoggedAnswers, Pace, Run, read_pages
from marketflow.sources.store import FileStore

# Made-up asset objects and API replies for the test.
ASSETS = json.dumps([{"id": "alpha", "symbol": "alp", "name": "Alpha", "current_price": 1.5, "market_cap": 10, "total_volume": 2}])
TS = dt.datetime(2024, 3, 10, 2, 30, 0, 123456)


def scripted(url, params, timeout):
    replies = {1: (200, ASSETS), 2: (200, ASSETS), 3: (429, '{"status":{"error_message":"slow down"}}'), 6: (200, "[]")}
    if params["page"] not in replies:
        raise ConnectionError("connection reset")
    return replies[params["page"]]


API = HttpApi("https://api.example.invalid/markets", {"per_page": 250}, transport=scripted)


def test_pauses_follow_successes_and_runs_share_the_tasks(spark):
    runs = [Run(f"run{i}", TS, (1, 2)) for i in range(5)]
    one = read_pages(spark, API, runs[:2], Pace(pause_s=0.2))
    assert one.rdd.getNumPartitions() == 1
    times = [r.requested_ts for r in one.collect()]
    assert len(times) == 4 and all((b - a).total_seconds() >= 0.2 for a, b in zip(times, times[1:]))
    several = read_pages(spark, API, runs, Pace(pause_s=0), max_parallel=3)
    assert several.rdd.getNumPartitions() == 3 and several.count() == 10


@pytest.fixture(scope="module")
def log(spark, sf_dir, tmp_path_factory):
    attempts = tables.read_table(spark, sf_dir, "fetch_attempts")
    return attempts, LoggedAnswers.store(attempts, str(tmp_path_factory.mktemp("log")))


class Counted:
    """Answers of a log that write down each request and break off after a number of them."""

    def __init__(self, answers, folder, limit):
        self.answers, self.folder, self.limit = answers, folder, limit

    def __call__(self, run_id, page, attempt):
        with open(f"{self.folder}/requests", "a+") as made:
            made.seek(0)
            if len(made.readlines()) >= self.limit:
                # Not an Exception: it ends the task instead of counting as a failed request.
                raise KeyboardInterrupt
            made.write(f"{run_id} {page} {attempt}\n")
        return self.answers(run_id, page, attempt)


def test_file_store(tmp_path):
    store = FileStore(f"file:{tmp_path}/a b")
    assert store.read("x/y.json") is None
    store.write("x/y.json", b"1")
    store.write("x/y.json", b"2")
    assert store.read("x/y.json") == b"2" and len(list((tmp_path / "a b" / "x").iterdir())) == 1
    store.remove("x/y.json")
    assert store.read("x/y.json") is None
