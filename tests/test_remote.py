"""The remote scorer, driven by fake transports (no sockets)."""

import http.client
import json
import os
import socket
import sys
import tempfile
import threading
import time

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from logwarden.operators.remote import DeadlineExceeded, HttpTransport, score_remote

# The fake transports below run inside Python workers, which cannot import
# this test module; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EchoTransport:
    """Answers with the request's own id, after a delay that varies per row.

    Records, in a file per process, how many calls were in flight at most and
    how many calls were made.
    """

    def __init__(self, log_dir, delay=0.01):
        self.log_dir = log_dir
        self.delay = delay
        self.lock = threading.Lock()
        self.active = 0
        self.peak = 0
        self.calls = 0

    def __call__(self, request, *context):
        body = json.loads(request)
        with self.lock:
            self.active += 1
            self.calls += 1
            self.peak = max(self.peak, self.active)
        # Later rows finish first, so replies complete out of order.
        time.sleep(self.delay * (1 + (7 - body["i"] % 8)) / 8)
        with self.lock:
            self.active -= 1
            path = os.path.join(self.log_dir, f"{os.getpid()}-{id(self)}.json")
            with open(path, "w") as fh:
                json.dump({"peak": self.peak, "calls": self.calls}, fh)
        return 200, json.dumps({"echo": body["i"]})


def _requests(spark, n, parts=4):
    # Made-up request bodies for the test: a row id and a repeated, sometimes null request id.
    rows = [(i, json.dumps({"i": i, "requestId": None if i % 5 == 0 else f"r{i % 3}"})) for i in range(n)]
    return spark.createDataFrame(rows, "i INT, request STRING").repartition(parts)


def _log_totals(log_dir):
    peak = 0
    calls = 0
    for name in os.listdir(log_dir):
        with open(os.path.join(log_dir, name)) as fh:
            d = json.load(fh)
        peak = max(peak, d["peak"])
        calls += d["calls"]
    return peak, calls


def test_replies_stay_with_their_rows_and_calls_are_bounded(spark):
    log_dir = tempfile.mkdtemp(prefix="calls-")
    df = _requests(spark, 400)
    scored = score_remote(df, lambda: EchoTransport(log_dir), max_in_flight=5)
    # A filter above the scorer must not make it call twice.
    kept = scored.filter(F.col("http_status") == 200).collect()
    assert len(kept) == 400
    for r in kept:
        assert json.loads(r["body"])["echo"] == r["i"]
    peak, calls = _log_totals(log_dir)
    assert calls == 400
    assert 1 <= peak <= 5


def test_deadline_fails_or_drops(spark):
    df = _requests(spark, 8, parts=1)
    slow = score_remote(df, lambda: (lambda req, *c: (time.sleep(0.3), (200, "{}"))[1]), deadline_s=0.05)
    with pytest.raises(Exception) as err:
        slow.collect()
    assert "DeadlineExceeded" in str(err.value) or "exceeded" in str(err.value)
    dropped = score_remote(
        df, lambda: (lambda req, *c: (time.sleep(0.3), (200, "{}"))[1]), deadline_s=0.05, on_timeout="drop"
    ).collect()
    assert len(dropped) == 8 and all(r["http_status"] is None and r["body"] is None for r in dropped)
    assert issubclass(DeadlineExceeded, RuntimeError)


def test_transport_errors_become_no_reply(spark):
    def broken(req, *c):
        raise OSError("connection refused")

    rows = score_remote(_requests(spark, 10, parts=2), lambda: broken).collect()
    assert all(r["http_status"] is None for r in rows)


def test_http_transport_reports_refused_connection():
    # Port 9 on localhost is closed here; nothing listens and no server is started.
    status, body = HttpTransport("http://127.0.0.1:9/predict", 0.2, 0.2)(b"{}")
    assert status is None and body is None


PlainConnection = http.client.HTTPConnection


class OneSidedService:
    """Connections to a made-up service that reads every request but answers only some."""

    def __init__(self, answers):
        self.answers, self.read, self.opened = list(answers), [], 0

    def connect(self, transport):
        service, (ours, theirs) = self, socket.socketpair()
        service.opened += 1

        class Connection(PlainConnection):
            def connect(self):
                self.sock = ours

            def request(self, method, url, body=None, headers=None):
                super().request(method, url, body=body, headers=headers or {})
                service.read.append(theirs.recv(65536))
                if service.answers.pop(0):
                    theirs.sendall(b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\n{}")
                else:
                    theirs.close()

            def idle_close(self):
                theirs.close()

        return Connection(transport.host)


def test_a_request_that_was_read_is_not_sent_again(monkeypatch):
    service, transport = OneSidedService([True, False, True]), HttpTransport("http://model/predict")
    monkeypatch.setattr("logwarden.operators.remote.http.client.HTTPConnection", lambda *a, **k: service.connect(transport))
    assert [transport(b"{}")[0] for _ in range(3)] == [200, None, 200]
    assert len(service.read) == 3 and service.opened == 2


def test_a_connection_closed_while_idle_is_replaced(monkeypatch):
    service, transport = OneSidedService([True, True]), HttpTransport("http://model/predict")
    monkeypatch.setattr("logwarden.operators.remote.http.client.HTTPConnection", lambda *a, **k: service.connect(transport))
    assert transport(b"{}")[0] == 200
    transport._local.conn.idle_close()
    assert transport(b"{}")[0] == 200
    assert len(service.read) == 2 and service.opened == 2
