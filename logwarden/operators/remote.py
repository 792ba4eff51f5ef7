"""Scoring logs against the model service.

Two services give the same output columns, ``http_status`` and ``body``:

* ``score_remote`` posts each request body to the service from inside the
  tasks.  It is a ``mapInArrow`` node, which Catalyst never duplicates or
  re-evaluates for a filter above it, so each row is sent exactly once per
  task attempt.  Calls run on a bounded thread pool per task
  (``max_in_flight``), each with connect/read timeouts and an overall
  deadline; a reply always stays with its own row (rows are paired by
  position in the batch, never re-joined by request id).
* ``recorded_replies`` answers from a log of earlier calls: the reply to a
  message is its call with the greatest ``call_id``.  That is a keyed
  aggregate and a join on the message position, entirely in the JVM.

Task retries repeat calls of the retried task; persist scored rows before
writing them to more than one destination.
"""

from __future__ import annotations

import concurrent.futures as cf
import http.client
import select
import threading
import time
import urllib.parse
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.schemas import POSITION

# A transport takes the request bytes (plus any per-row context values the
# caller asked for) and returns (http_status, body text); (None, None) means
# no reply (refused, I/O error or timeout).
Transport = Callable[..., "tuple[int | None, str | None]"]


class HttpTransport:
    """POST ``application/json; charset=utf-8`` to a URL with socket timeouts.

    Each worker thread keeps one persistent (keep-alive) connection and
    reconnects after an error, so a task reuses at most ``max_in_flight``
    connections for all its calls.
    """

    def __init__(self, url: str, connect_timeout_s: float = 2.0, read_timeout_s: float = 2.0):
        parts = urllib.parse.urlsplit(url)
        if parts.scheme not in ("http", "https") or not parts.hostname:
            raise ValueError(f"not an http(s) URL: {url!r}")
        self.url = url
        self.scheme = parts.scheme
        self.host = parts.hostname
        self.port = parts.port
        self.path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
        self.connect_timeout_s = connect_timeout_s
        self.read_timeout_s = read_timeout_s
        self._local = threading.local()
        self._open: list = []
        self._lock = threading.Lock()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("_local", "_open", "_lock")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._local = threading.local()
        self._open = []
        self._lock = threading.Lock()

    def _connection(self):
        conn = getattr(self._local, "conn", None)
        # An idle connection has nothing to read, unless the service has closed it.
        if conn is not None and select.select([conn.sock], [], [], 0)[0]:
            self._drop()
            conn = None
        if conn is None:
            cls = http.client.HTTPSConnection if self.scheme == "https" else http.client.HTTPConnection
            conn = cls(self.host, self.port, timeout=self.connect_timeout_s)
            conn.connect()
            conn.sock.settimeout(self.read_timeout_s)
            self._local.conn = conn
            with self._lock:
                self._open.append(conn)
        return conn

    def _drop(self):
        conn = getattr(self._local, "conn", None)
        if conn is not None:
            conn.close()
        self._local.conn = None

    def __call__(self, request: bytes, *context):
        """The reply, or no reply after an error; a request that may have been read is never sent again."""
        try:
            return self._post(request)
        except (OSError, http.client.HTTPException):
            self._drop()
            return None, None

    def _post(self, request: bytes) -> tuple[int, str]:
        conn = self._connection()
        conn.request("POST", self.path, body=request, headers={"Content-Type": "application/json; charset=utf-8"})
        resp = conn.getresponse()
        return resp.status, resp.read().decode("utf-8", errors="replace")

    def close(self):
        """Close every connection opened by any worker thread."""
        with self._lock:
            conns, self._open = self._open, []
        for conn in conns:
            conn.close()


class DeadlineExceeded(RuntimeError):
    """A call did not finish within the per-record deadline."""


@dataclass(frozen=True)
class ReplayTransport:
    """Answers each call with the reply recorded for that row.

    The row carries the recorded ``(http_status, body)`` as context; a row
    without a recorded call gets no reply.  Used to re-run scoring over a
    recorded call log (backfills, audits) through the same client path.
    """

    def __call__(self, request: bytes, status=None, body=None):
        return (None if status is None else int(status)), body


#: The status of a request that a circuit breaker has held back.
NOT_CALLED = 0


class CircuitBreaker:
    """Stops calling a service after ``failures`` calls in a row without an answer or with a server error.

    From then on, one call every ``pause_s`` seconds goes out as a probe, and the
    others are held back (``NOT_CALLED``) until a probe is answered.
    """

    def __init__(self, transport: Transport, failures: int = 20, pause_s: float = 1.0):
        self.transport, self.failures, self.pause_s = transport, failures, pause_s
        self._failed, self._next_probe, self._lock = 0, 0.0, threading.Lock()

    def __call__(self, request: bytes, *context):
        with self._lock:
            if self._failed >= self.failures:
                if time.monotonic() < self._next_probe:
                    return NOT_CALLED, None
                self._next_probe = time.monotonic() + self.pause_s
        status, body = None, None
        try:
            status, body = self.transport(request, *context)
        finally:
            with self._lock:
                self._failed = self._failed + 1 if status is None or status >= 500 else 0
                if self._failed == self.failures:
                    self._next_probe = time.monotonic() + self.pause_s
        return status, body

    def close(self):
        if hasattr(self.transport, "close"):
            self.transport.close()


def _call_batch(
    pool: cf.ThreadPoolExecutor,
    requests: list[bytes | None],
    contexts: list[tuple],
    transport: Transport,
    deadline_s: float,
    on_timeout: str,
):
    statuses: list[int | None] = [None] * len(requests)
    bodies: list[str | None] = [None] * len(requests)
    futures, begun = {}, {}
    for i, req in enumerate(requests):
        if req is None:
            continue
        futures[pool.submit(_timed, transport, req, contexts[i], begun, i)] = i
    for fut, i in futures.items():
        # A call's time runs from its start; one that still waits for a free worker has all of it.
        while (left := begun.get(i, time.monotonic()) + deadline_s - time.monotonic()) > 0:
            if cf.wait([fut], timeout=left).done:
                break
        elapsed = fut.result()[2] if fut.done() else deadline_s + 1
        if elapsed > deadline_s:
            if on_timeout == "fail":
                raise DeadlineExceeded(f"model call exceeded {deadline_s}s")
            continue
        statuses[i], bodies[i], _ = fut.result()
    return statuses, bodies


def _timed(transport: Transport, request: bytes, context: tuple, begun: dict[int, float], i: int):
    """Reply and duration of one call; a connection that fails gives no reply."""
    started = begun[i] = time.monotonic()
    try:
        status, body = transport(request, *context)
    except (OSError, http.client.HTTPException):
        status, body = None, None
    return status, body, time.monotonic() - started


def score_remote(
    df: DataFrame,
    transport_factory: Callable[[], Transport],
    request_col: str = "request",
    max_in_flight: int = 50,
    deadline_s: float = 5.0,
    on_timeout: str = "fail",
    context_cols: list[str] | None = None,
) -> DataFrame:
    """Call the service once per row and add ``http_status`` and ``body``.

    ``transport_factory`` is called inside each task, so clients and
    connection pools are created on the executors.  ``on_timeout`` is 'fail'
    (the task fails, as a missed deadline should not pass silently) or 'drop'
    (the row gets no reply).
    """
    if on_timeout not in ("fail", "drop"):
        raise ValueError("on_timeout must be 'fail' or 'drop'")
    out_schema = T.StructType(
        df.schema.fields
        + [T.StructField("http_status", T.IntegerType(), True), T.StructField("body", T.StringType(), True)]
    )
    idx = df.columns.index(request_col)
    ctx_idx = [df.columns.index(c) for c in (context_cols or [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One client and one bounded pool per task, closed when the task ends.
        transport = transport_factory()
        pool = cf.ThreadPoolExecutor(max_workers=max_in_flight)
        try:
            for batch in batches:
                col = batch.column(idx)
                reqs = [None if v is None else (v.encode("utf-8") if isinstance(v, str) else v) for v in col.to_pylist()]
                ctx_values = [batch.column(j).to_pylist() for j in ctx_idx]
                contexts = list(zip(*ctx_values)) if ctx_values else [()] * len(reqs)
                statuses, bodies = _call_batch(pool, reqs, contexts, transport, deadline_s, on_timeout)
                arrays = list(batch.columns) + [pa.array(statuses, pa.int32()), pa.array(bodies, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, names=list(batch.schema.names) + ["http_status", "body"])
        finally:
            pool.shutdown(wait=False, cancel_futures=True)  # abandoned calls end with their sockets
            close = getattr(transport, "close", None)
            if close is not None:
                close()

    return df.mapInArrow(run, out_schema)


def latest_calls(calls: DataFrame, topic: str) -> DataFrame:
    """The last recorded call (greatest ``call_id``) per message position of a topic."""
    last = F.max_by(F.struct("call_id", "http_status", "body"), "call_id")
    return (
        calls.filter(F.col("topic") == F.lit(topic))
        .groupBy(*POSITION)
        .agg(last.alias("_c"))
        .select(*POSITION, "_c.call_id", "_c.http_status", "_c.body")
    )


def recorded_replies(logs: DataFrame, calls: DataFrame, topic: str) -> DataFrame:
    """Attach each message's recorded reply (``http_status``, ``body``; null if none).

    Both sides are keyed by position; the call-log aggregate is already hash
    partitioned on the join key, so the join adds no exchange on that side.
    Spark broadcasts the reply side only if its measured size is under the
    broadcast threshold.
    """
    return logs.join(latest_calls(calls, topic), on=POSITION, how="left")


def http_scorer(
    url: str,
    max_in_flight: int = 50,
    deadline_s: float = 5.0,
    on_timeout: str = "fail",
    connect_timeout_s: float = 2.0,
    read_timeout_s: float = 2.0,
) -> Callable[[DataFrame], DataFrame]:
    """A scorer for the detection jobs that posts each decoded log to the model service.

    The returned function takes decoded logs (the nine fields as columns) and
    adds ``http_status`` and ``body``; the request body is the flat log.
    """
    from logwarden.functions.render import log_struct_of, request_json

    def factory() -> Transport:
        return HttpTransport(url, connect_timeout_s, read_timeout_s)

    def score(logs: DataFrame) -> DataFrame:
        with_request = logs.withColumn("_request", request_json(log_struct_of()))
        scored = score_remote(
            with_request, factory, request_col="_request", max_in_flight=max_in_flight,
            deadline_s=deadline_s, on_timeout=on_timeout,
        )
        return scored.drop("_request")

    return score
