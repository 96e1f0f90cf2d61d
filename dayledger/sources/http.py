"""Fetching one GET response per request row.

Requests are spread over ``parallelism`` tasks; each task fetches its rows
one by one with the standard library and returns status and body, whatever the
status. A request that gets no response (no connection, or none in time) has a null
status and the reason as its body.
"""

from __future__ import annotations

import urllib.error
import urllib.request
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

RESPONSE_SCHEMA = (
    "feed string, ds date, url string, attempt int, http_status int, body string, response_id long"
)


def get(url: str, timeout: float) -> tuple[int | None, str]:
    """Status and body of one request."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            # Non-HTTP URLs (file://) carry no status; a successful read is a 200.
            status = getattr(response, "status", None) or 200
            return status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace")
    except OSError as error:
        return None, str(error)


def http_fetch(parallelism: int = 8, timeout: float = 60.0):
    """A fetch function: requests ``(feed, ds, url, attempt)`` -> responses."""

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            got = [get(u, timeout) for u in batch["url"]]
            out = batch[["feed", "ds", "url", "attempt"]].copy()
            out["http_status"] = pd.array([g[0] for g in got], dtype="Int32")
            out["body"] = [g[1] for g in got]
            out["response_id"] = [zlib.crc32(f"{u}#{a}".encode()) for u, a in zip(batch["url"], batch["attempt"])]
            yield out

    def fetch(requests: DataFrame) -> DataFrame:
        cols = requests.select("feed", "ds", "url", "attempt")
        return cols.repartition(parallelism).mapInPandas(fetch_batches, RESPONSE_SCHEMA)

    return fetch
