"""Builders of small captured-traffic tables for hand-written cases.

Every page, shop, product and URL built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

CAPTURE_DDL = ("page_key bigint, run_id string, marketplace string, stage string, seq bigint, "
               "method string, url string, request_body string, status int, body string, "
               "fetched_at timestamp")
QUEUE_DDL = "seq bigint, queue string, run_id string, value string, pushed_at timestamp"
PAGES_DDL = ("page_key bigint, run_id string, marketplace string, url string, status int, "
             "html string, fetched_at timestamp")
T0 = dt.datetime(2026, 7, 1)


def capture(page_key, body, marketplace="pasarnusa", stage="products", status=200, url="u",
            run_id="r1", seq=None, method="GET", request_body=None):
    if not isinstance(body, str) and body is not None:
        body = json.dumps(body)
    return (page_key, run_id, marketplace, stage, page_key if seq is None else seq, method, url,
            request_body, status, body, T0)


def captures_df(spark, rows):
    return spark.createDataFrame(rows, CAPTURE_DDL)


def queue_df(spark, rows):
    return spark.createDataFrame([(s, q, r, v, T0) for s, q, r, v in rows], QUEUE_DDL)


def state_page(state: dict | str, before: str = "<html><body>", after: str = "</body></html>") -> str:
    text = state if isinstance(state, str) else json.dumps(state)
    return f"{before}<script>window.__cache={text};</script>{after}"
