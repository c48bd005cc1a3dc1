"""Paged HTTP source, read once or as a stream, with a log row for every request.

A run asks for its pages one after another.  A page is tried up to ``max_attempts`` times: a status
below 400 ends it, a failed status is tried again at once, and a request that gets no response ends
it with a null status and the error text.  A pause follows every success, which keeps the API from
throttling.  The run ends at its first page that is not accepted, that is, whose response is not a
non-empty JSON array.  Rows follow the fetch-log schema, so the validators in
:mod:`marketflow.operators.fetch` and the bronze landing consume them directly.

Each task carries out whole runs in turn, so the number of tasks limits how many requests are open
at once over all runs.

* :func:`read_pages` is lazy and each action fetches again, so write its rows once before checking them.
* :func:`stream_pages` keeps every finished page in a folder as soon as it has it.  A stopped
  stream therefore asks for no page again that it has, even of a run that it was in the middle of.

What answers is any picklable callable ``(run_id, page, attempt) -> (status, body)``:
:class:`HttpApi`, or :class:`LoggedAnswers`, which replays a stored fetch log.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from marketflow.operators.fetch import MAX_ATTEMPTS, distinct_attempts
from marketflow.schemas import FETCH_ATTEMPT_SCHEMA
from marketflow.sources.store import FileStore

# Python code of this module runs inside tasks; ship it by value so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, dict, float], tuple[int, str]]
Answers = Callable[[str, int, int], tuple[int, str]]


class Run(NamedTuple):
    """A run to fetch: its id, its single clock reading, and its pages in the order to ask for."""

    run_id: str
    batch_ts: dt.datetime
    pages: tuple[int, ...]


class NoAnswer(Exception):
    """The log holds no further answer for a page."""


class NoResponse(Exception):
    """A request that got no response, with the error text of the log."""


def urllib_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """GET ``url?params``; HTTP errors are responses, not exceptions."""
    full = f"{url}?{urllib.parse.urlencode(params)}" if params else url
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpApi:
    """The live API; ``transport`` is any picklable ``(url, params, timeout) -> (status, body)``."""

    url: str
    params: dict = field(default_factory=dict)
    timeout_s: float = 30.0
    transport: Transport = urllib_transport

    def __call__(self, run_id: str, page: int, attempt: int) -> tuple[int, str]:
        return self.transport(self.url, {**self.params, "page": page}, self.timeout_s)


@dataclass(frozen=True)
class LoggedAnswers:
    """Answers from a fetch log that :meth:`store` has laid out by page, for replays and dry runs."""

    folder: str

    @classmethod
    def store(cls, attempts: DataFrame, folder: str) -> LoggedAnswers:
        """Write each page's distinct answers into a file of its own, by the tasks that hold them."""
        answer = F.struct("attempt", "status_code", "body", "transport_error")
        pages = distinct_attempts(attempts).groupBy("run_id", "page_number").agg(F.sort_array(F.collect_list(answer)).alias("answers"))
        logged = cls(folder)

        def write(rows: Iterator) -> None:
            for row in rows:
                answers = [[x["status_code"], x["body"], x["transport_error"]] for x in row["answers"]]
                FileStore(folder).write(page_file(row["run_id"], row["page_number"]), json.dumps(answers).encode())

        pages.foreachPartition(write)
        return logged

    def __call__(self, run_id: str, page: int, attempt: int) -> tuple[int, str]:
        answers = json.loads(FileStore(self.folder).read(page_file(run_id, page)) or b"[]")
        if attempt > len(answers):
            raise NoAnswer
        status, body, error = answers[attempt - 1]
        if status is None:
            raise NoResponse(error)
        return status, body


def page_file(run_id: str, page: int) -> str:
    return f"{urllib.parse.quote(run_id, safe='')}/page-{page}.json"


def is_accepted(status: int | None, body: str | None) -> bool:
    """Whether a response ends a page well: any success whose body is a non-empty JSON array."""
    if status is None or status >= 400:
        return False
    try:
        assets = json.loads(body or "")
    except ValueError:
        return False
    return isinstance(assets, list) and bool(assets)


@dataclass(frozen=True)
class Pace:
    """How often a page is tried and how long a success is followed by a pause."""

    max_attempts: int = MAX_ATTEMPTS
    pause_s: float = 5.0


def fetch_page(answers: Answers, run: Run, page: int, pace: Pace) -> list[tuple]:
    """Log rows of one page's requests, in order."""
    rows: list[tuple] = []
    for attempt in range(1, pace.max_attempts + 1):
        requested = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            status, body = answers(run.run_id, page, attempt)
        except NoAnswer:
            break
        except Exception as exc:
            error = str(exc) if isinstance(exc, NoResponse) else f"{type(exc).__name__}: {exc}"
            rows.append((*run[:2], page, attempt, requested, None, None, error))
            break
        rows.append((*run[:2], page, attempt, requested, int(status), body, None))
        if int(status) < 400:
            time.sleep(pace.pause_s)
            break
    return rows


def fetch_run(answers: Answers, run: Run, pace: Pace, kept: str | None = None) -> Iterator[tuple]:
    """Log rows of a run's pages up to the first that is not accepted.

    With a folder ``kept``, finished pages are stored there and not requested again.
    """
    for page in run.pages:
        name = page_file(run.run_id, page)
        stored = FileStore(kept).read(name) if kept else None
        if stored is None:
            rows = fetch_page(answers, run, page, pace)
            if kept:
                FileStore(kept).write(name, json.dumps([[*row[3:4], row[4].isoformat(), *row[5:]] for row in rows]).encode())
        else:
            rows = [(*run[:2], page, attempt, dt.datetime.fromisoformat(asked), *rest) for attempt, asked, *rest in json.loads(stored)]
        yield from rows
        if not rows or not is_accepted(*rows[-1][5:7]):
            return


class _Runs(InputPartition):
    """Runs that one task carries out in turn."""

    def __init__(self, runs: list[Run]):
        self.runs = runs


def page_source(answers: Answers, runs: Sequence[Run], pace: Pace, max_parallel: int, kept: str | None = None) -> type[DataSource]:
    """A data source class over the runs, to be read whole or as a stream.

    The stream's position is a number of runs; how far a run has got is known from its stored pages.
    """

    def dealt(asked: Sequence[Run]) -> list[_Runs]:
        n = min(max(1, max_parallel), len(asked))
        return [_Runs(list(asked[i::n])) for i in range(n)]

    def log_rows(partition: _Runs) -> Iterator[tuple]:
        for run in partition.runs:
            yield from fetch_run(answers, run, pace, kept)

    class PageReader(DataSourceReader):
        def partitions(self):
            return dealt(runs)

        def read(self, partition: _Runs):
            yield from log_rows(partition)

    class PageStream(DataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {"runs": 0}

        def latestOffset(self) -> dict:
            return {"runs": len(runs)}

        def partitions(self, start: dict, end: dict):
            return dealt(runs[start["runs"] : end["runs"]])

        def read(self, partition: _Runs):
            yield from log_rows(partition)

    class PageSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "marketflow_pages"

        def schema(self):
            return FETCH_ATTEMPT_SCHEMA

        def reader(self, schema):
            return PageReader()

        def streamReader(self, schema):
            return PageStream()

    return PageSource


def read_pages(spark: SparkSession, answers: Answers, runs: Sequence[Run], pace: Pace = Pace(), max_parallel: int = 1) -> DataFrame:
    """Fetch-log rows of the runs; at most ``max_parallel`` requests are open at a time over all of them."""
    spark.dataSource.register(page_source(answers, runs, pace, max_parallel))
    return spark.read.format("marketflow_pages").load()


def stream_pages(
    spark: SparkSession, answers: Answers, runs: Sequence[Run], kept: str, pace: Pace = Pace(), max_parallel: int = 1
) -> DataFrame:
    """The same rows as a stream, with finished pages stored in the folder ``kept``.

    A restarted stream goes on behind the runs of its checkpoint, so later runs are added at the end of ``runs``.
    """
    spark.dataSource.register(page_source(answers, runs, pace, max_parallel, kept))
    return spark.readStream.format("marketflow_pages").load()


def logged_runs(attempts: DataFrame) -> list[Run]:
    """The runs of a fetch log in order of time, each with the pages that it asked for: one small row a run."""
    runs = attempts.groupBy("run_id").agg(F.max("batch_ts").alias("batch_ts"), F.sort_array(F.collect_set("page_number")).alias("pages"))
    return [Run(row["run_id"], row["batch_ts"], tuple(row["pages"])) for row in runs.orderBy("batch_ts", "run_id").collect()]
