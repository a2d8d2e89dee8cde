"""Fetch documents from web services on the executors."""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    xxhash64,
)

from stillwell.storage.scratch import materialize
from stillwell.storage.table import Table

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A lane is a queue of sequential requests to one host. Each task processes up to this many lanes concurrently.
CONNECTIONS_PER_TASK = 16

# A task's threads share one core, so the task count also scales with the number of requests in a wave.
REQUESTS_PER_TASK = 1_000

# Flush a batch of responses to Spark once it reaches this many responses or characters.
_MAX_BATCH_RESPONSES = 500
_MAX_BATCH_CHARS = 4 << 20

_HASH_BUCKETS = 1 << 40
_HOST = r"://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"

# Size of the ID range that ``monotonically_increasing_id`` reserves for each partition.
_IDS_PER_TASK = 1 << 33

_FETCHED_SCHEMA = (
    "fetched_at timestamp_ntz, url string, status int, body string, error string"
)
_FETCHED_ARROW_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us"),
        "url": pa.string(),
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class HttpResponse:
    """The result of an HTTP request. ``status`` is None if the connection failed."""

    status: int | None
    body: str | None = None
    error: str | None = None


Transport = Callable[[str], HttpResponse]


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends plain HTTP GET requests."""

    timeout_seconds: float = 120.0

    def __call__(self, url: str) -> HttpResponse:
        if not url.lower().startswith(("http://", "https://")):
            return HttpResponse(None, error="not an HTTP URL")
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                charset = response.headers.get_content_charset("utf-8")
                return HttpResponse(response.status, response.read().decode(charset))
        except HTTPError as exc:
            return HttpResponse(exc.code)


def fetch_into(
    responses_table: Table,
    urls_df: DataFrame,
    transport: Transport,
    request_type: str = "feed",
    connections: int = 8,
    requests_per_wave: int = 2_000,
) -> DataFrame:
    """Fetch each distinct ``url`` once, append the responses to ``responses_table`` and return the appended rows.

    The body is stored only for status 200. A failed request is recorded and does not stop the others. The URLs are
    split into waves that are committed separately, so a task retry repeats few requests and an interrupted run keeps
    its completed waves.

    Args:
        connections: Maximum concurrent requests per host. Set this by what the service can handle, not by cluster
            size. Hosts do not share connections, so a slow host does not block the others within a wave.
        requests_per_wave: Approximate number of requests per connection in each wave.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        url_queues = defaultdict(list)
        for batch in batches:
            for request in batch.to_pylist():
                url_queues[request["host"], request["lane"]].append(request["url"])
        yield from _to_record_batches(
            _fetch_concurrently(transport, url_queues.values())
        )

    routing_cols = {
        "host": lower(regexp_extract("url", _HOST, 1)),
        "lane": pmod(F.hash("url"), lit(connections)),
        "lot": pmod(xxhash64("url"), lit(_HASH_BUCKETS)),
    }
    # Sort by hash bucket (``lot``) so that each wave's URLs are contiguous in the files.
    pending_df = materialize(
        urls_df.select("url")
        .dropna()
        .distinct()
        .withColumns(routing_cols)
        .sortWithinPartitions("lot")
    )
    lanes_per_host = least("count", lit(connections))
    host_counts_df = pending_df.groupBy("host").count()
    num_urls, max_per_host, num_lanes = (
        host_counts_df.agg(F.sum("count"), F.max("count"), F.sum(lanes_per_host))
        .fillna(0)
        .first()
    )
    num_waves = math.ceil(max_per_host / (connections * requests_per_wave))
    num_cores = min(
        num_lanes,
        urls_df.sparkSession.sparkContext.defaultParallelism,
        num_urls // (num_waves * REQUESTS_PER_TASK or 1),
    )
    # Lanes are assigned round-robin starting at the host's hash, which can skew, so size tasks at half capacity.
    num_tasks = max(math.ceil(2 * num_lanes / CONNECTIONS_PER_TASK), num_cores)
    partition_id = pmod(F.hash("host").cast("long") + col("lane"), lit(num_tasks)).cast(
        "int"
    )

    start_version = responses_table.versions.current()
    next_id = (responses_table.read().agg(F.max("response_id")).first()[0] or 0) + 1
    for wave in range(num_waves):
        wave_df = pending_df.filter(
            col("lot").between(
                wave * _HASH_BUCKETS // num_waves,
                (wave + 1) * _HASH_BUCKETS // num_waves - 1,
            )
        )
        fetched_df = wave_df.repartitionById(num_tasks, partition_id).mapInArrow(
            fetch_partition, _FETCHED_SCHEMA
        )
        response_id = (
            monotonically_increasing_id() + next_id + wave * num_tasks * _IDS_PER_TASK
        )
        responses_table.append(
            fetched_df.withColumns(
                {"response_id": response_id, "request_type": lit(request_type)}
            )
        )
    return responses_table.read_added_since(start_version)


def _to_record_batches(responses: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, num_chars = [], 0
    for response in responses:
        batch.append(response)
        num_chars += len(response["body"] or "")
        if len(batch) == _MAX_BATCH_RESPONSES or num_chars >= _MAX_BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(batch, _FETCHED_ARROW_SCHEMA)
            batch, num_chars = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, _FETCHED_ARROW_SCHEMA)


def _fetch_concurrently(
    transport: Transport, url_queues: Iterable[list[str]]
) -> Iterator[dict]:
    """Yield responses as they complete. Each queue's next request starts after its previous response is consumed."""
    pending_queues, in_flight = iter(url_queues), {}
    with ThreadPoolExecutor(CONNECTIONS_PER_TASK) as pool:
        ready_queues = list(islice(pending_queues, CONNECTIONS_PER_TASK))
        while ready_queues or in_flight:
            in_flight |= {
                pool.submit(_fetch, transport, queue.pop()): queue
                for queue in ready_queues
            }
            ready_queues = []
            for future in wait(in_flight, return_when=FIRST_COMPLETED).done:
                yield future.result()
                if queue := in_flight.pop(future) or next(pending_queues, None):
                    ready_queues.append(queue)


def _fetch(transport: Transport, url: str) -> dict:
    try:
        response = transport(url)
    except Exception as exc:
        response = HttpResponse(None, error=f"{type(exc).__name__}: {exc}")
    return {
        "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        "url": url,
        "status": response.status,
        "body": response.body if response.status == 200 else None,
        "error": response.error,
    }
