"""Fetching feeds and pages over the network as Spark stages.

Requests are rows (url, headers, timeouts). They are spread over tasks by
host, so one task talks to one host at a time, and each response becomes a
row: ``http_status`` (null when nothing answered), ``body`` (null when nothing
came back) and ``error`` (null on success). A failed fetch is a row, never a
failed job. Fetching has side effects and is not repeatable, so callers write
the response rows out before anything else reads them.

The transport is a plain callable ``(url, headers, timeout_s) -> (status,
body, error)``; the default uses the standard library and also reads
``file:`` URLs.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.urls import host

Transport = Callable[[str, list, float, float], tuple]

RESPONSE_SCHEMA = "request_id long, url string, polled_ms long, http_status int, body string, error string"
DEFAULT_CONNECT_MS = 5000
DEFAULT_READ_MS = 5000
RESPONSES_HELD = 16


def _decode(raw: bytes, charset: str | None) -> str:
    return raw.decode(charset or "utf-8", errors="replace")


def _with_read_timeout(connection: type, read_s: float) -> type:
    """A connection class that waits ``read_s`` for data, whatever its timeout for connecting."""

    class Connection(connection):
        def connect(self):
            super().connect()
            self.sock.settimeout(read_s)

    return Connection


def _opener(read_s: float) -> urllib.request.OpenerDirector:
    class Http(urllib.request.HTTPHandler):
        def http_open(self, req):
            return self.do_open(_with_read_timeout(http.client.HTTPConnection, read_s), req)

    class Https(urllib.request.HTTPSHandler):
        def https_open(self, req):
            return self.do_open(_with_read_timeout(http.client.HTTPSConnection, read_s), req)

    return urllib.request.build_opener(Http, Https)


def http_get(url: str, headers: list, connect_s: float, read_s: float) -> tuple:
    """GET with headers and timeouts for connecting and reading, following redirects; failures become an error text."""
    req = urllib.request.Request(url, headers={h["name"]: h["value"] for h in headers or [] if h["name"]})
    try:
        with _opener(read_s).open(req, timeout=connect_s) as resp:
            status = getattr(resp, "status", None) or 200
            return status, _decode(resp.read(), resp.headers.get_content_charset()), None
    except urllib.error.HTTPError as e:
        body = e.read() if e.fp is not None else b""
        return e.code, _decode(body, None), f"HTTP {e.code}"
    except Exception as e:  # a fetch failure is data, never a job failure
        return None, None, f"{type(e).__name__}: {e}"


def fetch(requests: DataFrame, transport: Transport | None = None, tasks: int | None = None) -> DataFrame:
    """Fetch every request row; returns one response row per request.

    ``requests``: request_id, url, headers (array of name/value), connect_ms, read_ms.
    """
    get = transport or http_get

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = lambda pdf: (pdf.iloc[at : at + RESPONSES_HELD] for at in range(0, len(pdf), RESPONSES_HELD))
        for pdf in (part for batch in batches for part in held(batch)):
            out = []
            for r in pdf.itertuples(index=False):
                headers = list(r.headers) if r.headers is not None else []
                polled = int(time.time() * 1000)
                status, body, error = get(r.url, headers, r.connect_ms / 1000, r.read_ms / 1000)
                out.append((r.request_id, r.url, polled, status, body, error))
            yield pd.DataFrame(out, columns=["request_id", "url", "polled_ms", "http_status", "body", "error"]).astype(
                {"http_status": "Int32"}
            )

    # Defaults are set here, as a missing number reaches the workers as NaN.
    requests = requests.withColumns({
        "connect_ms": F.coalesce("connect_ms", F.lit(DEFAULT_CONNECT_MS)), "read_ms": F.coalesce("read_ms", F.lit(DEFAULT_READ_MS)),
    })
    spread = requests.repartition(tasks or requests.sparkSession.sparkContext.defaultParallelism, host(F.col("url")))
    return spread.mapInPandas(run, RESPONSE_SCHEMA)
