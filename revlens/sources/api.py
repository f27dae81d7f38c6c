"""Fetching API responses as a Spark data source.

Each request (a feed and a date) is one input partition, fetched on an
executor, so many days or feeds are fetched in parallel across the cluster.
An answer may name further pages, which the same task follows.
Every call becomes one row shaped like the landed response tables, with the
HTTP status, the body text and an error message; a failed call is a row, not
a failed job, so one bad feed cannot stop the others.  The rows go straight
into the same unwrapping code as landed responses, or are landed as Parquet
first so that later actions do not call the API again.

Usage::

    spark.dataSource.register(ApiResponses)
    calls = (spark.read.format("revlens_api")
             .option("requests", json.dumps([{"source": "quill", "url": url, "date": "2025-06-01"}]))
             .option("token_env", "QUILL_TOKEN")
             .load())

Options: ``requests`` (a JSON list of objects with ``source``, ``url``,
``date`` and optional ``page`` and ``params``), ``date_param`` (query
parameter carrying the date, default ``date``), ``limit`` (optional record
cap sent as ``limit``), ``next_key`` (key of an answer that names the next
page), ``retries`` (further tries after a temporary failure, default 0),
``backoff`` (seconds before the first of them, doubled each time, default 1),
``timeout`` (seconds, default 60), ``token_env``
(name of the environment variable holding a bearer token on the executors)
and ``transport`` (``module:function`` of a callable
``(url, params, headers, timeout) -> (status, body)``; plain HTTP GET by
default).  Tokens never appear in the rows.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from revlens.sources.responses import spread_calls

API_RESPONSE_SCHEMA = (
    "source STRING, request_date DATE, page INT, fetched_at TIMESTAMP, http_status INT, body STRING, error STRING"
)


def http_get(url: str, params: dict, headers: dict, timeout: float) -> tuple[int | None, str | None]:
    """Plain HTTP GET returning (status, body); an HTTP error still returns its body."""
    query = urllib.parse.urlencode(params)
    request = urllib.request.Request(f"{url}?{query}" if query else url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace")


def _load_transport(spec: str | None):
    if not spec:
        return http_get
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def _call(fetch, url: str, params: dict, token: str | None, timeout: float) -> tuple:
    """Time, status, body and error of one call; a failed one gives its reason, without the token."""
    headers = {"Accept": "application/json"}
    if token:
        headers["Authorization"] = f"Bearer {token}"
    fetched = dt.datetime.now(dt.timezone.utc)
    try:
        return fetched, *fetch(url, params, headers, timeout), None
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
        return fetched, None, None, error.replace(token, "***") if token else error


LONGEST_WAIT = 60.0


def _is_temporary(status: int | None) -> bool:
    """No answer, too many requests, or a fault of the server: another try may succeed."""
    return status is None or status in (408, 425, 429) or status >= 500


def _next_page(body: str | None, next_key: str | None):
    """What an answer says under ``next_key``: a page number, an address, or None at the end."""
    if not next_key or not body:
        return None
    try:
        answer = json.loads(body)
    except ValueError:
        return None
    return (answer.get(next_key) or None) if isinstance(answer, dict) else None


def _pages(
    fetch, url: str, params: dict, token: str | None, timeout: float, page: int = 1,
    next_key: str | None = None, retries: int = 0, backoff: float = 1.0,
) -> Iterator[tuple]:
    """Page, try, time, status, body and error of every call that a request takes.

    A temporary failure is tried again after a pause that doubles each time.  Pages
    are followed until an answer names none, or one that was fetched already.
    """
    fetched = set()
    while (url, params.get("page")) not in fetched:
        fetched.add((url, params.get("page")))
        for tries in range(retries + 1):
            answer = _call(fetch, url, params, token, timeout)
            yield page, tries, *answer
            if not _is_temporary(answer[1]) or tries == retries:
                break
            time.sleep(min(backoff * 2**tries, LONGEST_WAIT))
        following = _next_page(answer[2], next_key) if answer[1] == 200 else None
        if following is None:
            return
        page += 1
        if isinstance(following, str) and not following.isdigit():
            # An address replaces the first one and carries its own parameters.
            url, params = urllib.parse.urljoin(url, following), {}
        else:
            params = params | {"page": int(following)}


def fetch_answers(
    requests: DataFrame, date_column: str, transport: str | None = None, timeout: float = 60,
    next_key: str | None = None, retries: int = 0, backoff: float = 1.0,
) -> DataFrame:
    """Answers to a table of requests, shaped like a landed response table.

    ``requests`` has the landed table's own key columns (``page``, the date and,
    for vendors, ``vendor_name``; for sales, ``attempt``), the ``url`` to call and
    ``token_env``, the name of the environment variable with the token.  Each row
    becomes one call on an executor, and a failed call a row with null status and
    body.  Write the result once and read it back: every action on it calls again.

    With ``next_key``, the pages that an answer names under that key are fetched too,
    one after the other in the same task.  Temporary failures get ``retries`` more
    tries.  Every try is a row, with the next ``attempt`` if the table has that
    column, so readers of landed calls find the last one.
    """
    kept = requests.drop("url", "token_env")
    schema = StructType(list(kept.schema)).add("fetched_at", "timestamp").add("http_status", "integer").add("body", "string")

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = _load_transport(transport)
        for batch in batches:
            for row in batch.to_dict("records"):
                url, token = row.pop("url"), os.environ.get(row.pop("token_env") or "")
                params = {"date": str(row[date_column]), "page": row["page"]}
                for page, tries, fetched, status, body, _ in _pages(fetch, url, params, token, timeout, row["page"], next_key, retries, backoff):
                    tried = {"attempt": row["attempt"] + tries} if "attempt" in row else {}
                    yield pd.DataFrame([row | tried | {"page": page, "fetched_at": fetched, "http_status": status, "body": body}])

    answers = spread_calls(requests).mapInPandas(ask, schema)
    return answers.select(F.xxhash64(*kept.columns, "fetched_at").alias("response_id"), "*")


class _Request(InputPartition):
    def __init__(self, source: str, url: str, date: str, page: int, params: dict):
        self.source, self.url, self.date, self.page, self.params = source, url, date, page, params


class ApiResponsesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.requests = json.loads(options.get("requests", "[]"))
        self.date_param = options.get("date_param", "date")
        self.limit = options.get("limit")
        self.timeout = float(options.get("timeout", "60"))
        self.following = {
            "next_key": options.get("next_key"), "retries": int(options.get("retries", "0")), "backoff": float(options.get("backoff", "1"))
        }
        self.token_env = options.get("token_env")
        self.transport = options.get("transport")

    def partitions(self):
        return [
            _Request(r["source"], r["url"], r["date"], int(r.get("page", 1)), dict(r.get("params", {})))
            for r in self.requests
        ]

    def read(self, partition: _Request) -> Iterator[tuple]:
        fetch = _load_transport(self.transport)
        params = {self.date_param: partition.date, **partition.params}
        if self.limit:
            params["limit"] = self.limit
        token = os.environ.get(self.token_env) if self.token_env else None
        day = dt.date.fromisoformat(partition.date)
        for page, _, *answer in _pages(fetch, partition.url, params, token, self.timeout, partition.page, **self.following):
            yield (partition.source, day, page, *answer)


class ApiResponses(DataSource):
    """Data source ``revlens_api``: one row per API call, fetched on executors."""

    @classmethod
    def name(cls) -> str:
        return "revlens_api"

    def schema(self) -> str:
        return API_RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ApiResponsesReader(self.options)
