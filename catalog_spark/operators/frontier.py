"""Request frontier: outcomes, latest captures, retries, seen-sets and request pairing.

A request is ``(method, url, request_body)``; NULL bodies are equal to each other, as
Spark's grouping treats NULL keys. Copies of a capture share its ``page_key`` and count
once. Every "latest" pick is a grouped ``max`` over a struct led by ``seq``, which combines
on the map side, so a request captured many times never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_spark.functions.columns import canonical_get
from catalog_spark.profiles import BELANJAKU, BELANJAKU_EMPTY_STATUS

REQUEST = ["method", "url", "request_body"]


def outcome(marketplace: Column | str = "marketplace", status: Column | str = "status") -> Column:
    """``ok`` for 2xx, ``empty`` for a belanjaku 422 (no products), else ``error``."""
    mp = F.col(marketplace) if isinstance(marketplace, str) else marketplace
    st = F.col(status) if isinstance(status, str) else status
    return (
        F.when((st >= 200) & (st <= 299), F.lit("ok"))
        .when((mp == BELANJAKU.marketplace) & (st == BELANJAKU_EMPTY_STATUS), F.lit("empty"))
        .otherwise(F.lit("error"))
    )


def capture_heads(captures: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Captures without their bodies, one row per ``page_key``."""
    cols = ["page_key", "run_id", "marketplace", "stage", "seq", "method", "url", "request_body",
            "status", *extra]
    return captures.select(*cols).dropDuplicates(["page_key"])


def classify_responses(captures: DataFrame) -> DataFrame:
    """``(page_key, marketplace, status, outcome)``, one row per capture."""
    return capture_heads(captures).select("page_key", "marketplace", "status", outcome().alias("outcome"))


def error_rejects(captures: DataFrame) -> DataFrame:
    """Error captures for the rejects table: ``(page_key, run_id, marketplace, stage, url,
    status)``."""
    return capture_heads(captures).where(outcome() == "error").select(
        "page_key", "run_id", "marketplace", "stage", "url", "status")


def latest_capture_per_request(captures: DataFrame) -> DataFrame:
    """Per request: the capture with the highest ``seq`` and how many captures it had."""
    return (
        capture_heads(captures)
        .groupBy(*REQUEST)
        .agg(F.max(F.struct("seq", "page_key", "status")).alias("last"),
             F.count(F.lit(1)).alias("n_captures"))
        .select(*REQUEST, "last.page_key", "last.seq", "last.status", "n_captures")
    )


def retry_queue(captures: DataFrame) -> DataFrame:
    """Requests of a run whose latest capture is an error, with their attempt count."""
    return (
        capture_heads(captures)
        .groupBy("run_id", *REQUEST)
        .agg(F.max(F.struct("seq", "status", "marketplace")).alias("last"),
             F.count(F.lit(1)).alias("attempts"))
        .where(outcome(F.col("last.marketplace"), F.col("last.status")) == "error")
        .select("run_id", *REQUEST, F.col("last.status").alias("last_status"),
                F.col("last.seq").alias("last_seq"), "attempts")
    )


def stage_counts(captures: DataFrame) -> DataFrame:
    """Distinct captures per (run_id, marketplace, stage)."""
    return capture_heads(captures).groupBy("run_id", "marketplace", "stage").agg(
        F.count(F.lit(1)).alias("n"))


def capture_outcome_report(captures: DataFrame) -> DataFrame:
    """Per (run_id, marketplace, stage): captures by outcome, distinct requests, and
    requests whose latest capture in the run is an error."""
    heads = capture_heads(captures).withColumn("outcome", outcome())
    keys = ["run_id", "marketplace", "stage"]
    per_request = heads.groupBy(*keys, *REQUEST).agg(
        F.max(F.struct("seq", "outcome")).alias("last"),
        F.count_if(F.col("outcome") == "ok").alias("ok"),
        F.count_if(F.col("outcome") == "empty").alias("empty"),
        F.count_if(F.col("outcome") == "error").alias("error"),
    )
    return per_request.groupBy(*keys).agg(
        F.sum("ok").cast("bigint").alias("n_ok"),
        F.sum("empty").cast("bigint").alias("n_empty"),
        F.sum("error").cast("bigint").alias("n_error"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("last.outcome") == "error").alias("n_unresolved"),
    )


def unseen_requests(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Queued GET requests whose canonical URL no capture of any run has issued.

    ``requests`` carries ``seq, run_id, url``. One row per unseen canonical URL, from its
    lowest-seq entry, with the URL as queued.
    """
    seen = (
        captures.where(F.col("method") == "GET")
        .select(canonical_get("url").alias("canon"))
        .distinct()
    )
    return (
        requests.select("seq", "run_id", "url", canonical_get("url").alias("canon"))
        .join(seen, "canon", "left_anti")
        .groupBy("canon").agg(F.min(F.struct("seq", "run_id", "url")).alias("first"))
        .select("first.seq", "first.run_id", "first.url")
    )


def match_requests(requests: DataFrame, captures: DataFrame, method: str = "GET") -> DataFrame:
    """Pair each request ``(seq, run_id, url)`` with its latest capture in the same run.

    Unmatched requests keep NULL ``page_key``, ``status`` and ``capture_seq``: the work
    still to fetch.
    """
    latest = (
        captures.where(F.col("method") == method)
        .select("run_id", "url", "seq", "page_key", "status")
        .groupBy("run_id", "url")
        .agg(F.max(F.struct("seq", "page_key", "status")).alias("last"))
        .select("run_id", "url", F.col("last.page_key").alias("page_key"),
                F.col("last.status").alias("status"), F.col("last.seq").alias("capture_seq"))
    )
    return requests.select("seq", "run_id", "url").join(latest, ["run_id", "url"], "left").select(
        "seq", "run_id", "url", "page_key", "status", "capture_seq")


# DuckDB statements of the same results, over the tables registered as views.
CAPTURE_HEADS_SQL = """
SELECT DISTINCT page_key, run_id, marketplace, stage, seq, method, url, request_body, status
FROM captures
"""

STAGE_COUNTS_SQL = """
SELECT run_id, marketplace, stage, count(DISTINCT page_key) AS n
FROM captures GROUP BY run_id, marketplace, stage
"""

CLASSIFY_RESPONSES_SQL = """
SELECT DISTINCT page_key, marketplace, status,
  CASE WHEN status BETWEEN 200 AND 299 THEN 'ok'
       WHEN marketplace = 'belanjaku' AND status = 422 THEN 'empty' ELSE 'error' END AS outcome
FROM captures
"""

LATEST_CAPTURE_PER_REQUEST_SQL = f"""
WITH c AS ({CAPTURE_HEADS_SQL})
SELECT method, url, request_body, arg_max(page_key, seq) AS page_key, max(seq) AS seq,
       arg_max(status, seq) AS status, count(*) AS n_captures
FROM c GROUP BY method, url, request_body
"""

RETRY_QUEUE_SQL = f"""
WITH c AS ({CAPTURE_HEADS_SQL}),
r AS (
  SELECT run_id, method, url, request_body, arg_max(status, seq) AS last_status,
         arg_max(marketplace, seq) AS mp, max(seq) AS last_seq, count(*) AS attempts
  FROM c GROUP BY run_id, method, url, request_body)
SELECT run_id, method, url, request_body, last_status, last_seq, attempts FROM r
WHERE NOT (last_status BETWEEN 200 AND 299) AND NOT (mp = 'belanjaku' AND last_status = 422)
"""

CAPTURE_OUTCOME_REPORT_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN status BETWEEN 200 AND 299 THEN 'ok'
                 WHEN marketplace = 'belanjaku' AND status = 422 THEN 'empty' ELSE 'error' END AS outcome
  FROM ({CAPTURE_HEADS_SQL})),
r AS (
  SELECT run_id, marketplace, stage, method, url, request_body, arg_max(outcome, seq) AS last
  FROM c GROUP BY ALL)
SELECT k.run_id, k.marketplace, k.stage, k.n_ok, k.n_empty, k.n_error, u.n_requests, u.n_unresolved
FROM (SELECT run_id, marketplace, stage, count(*) FILTER (outcome = 'ok') AS n_ok,
             count(*) FILTER (outcome = 'empty') AS n_empty, count(*) FILTER (outcome = 'error') AS n_error
      FROM c GROUP BY ALL) k
JOIN (SELECT run_id, marketplace, stage, count(*) AS n_requests,
             count(*) FILTER (last = 'error') AS n_unresolved
      FROM r GROUP BY ALL) u USING (run_id, marketplace, stage)
"""


def match_responses(requests: DataFrame, captures: DataFrame, method: str = "GET") -> DataFrame:
    """Pair requests with their latest capture in the same run: see :func:`match_requests`."""
    return match_requests(requests, captures, method)


def dedupe_urls(df: DataFrame, order: str = "seq", url: str = "url") -> DataFrame:
    """Keep, whole, the row with the lowest ``order`` for each exact ``url``.

    A grouped ``min`` over a struct led by ``order`` combines on the map side, so a URL
    repeated many times never gathers its rows in one task.
    """
    others = [c for c in df.columns if c not in (order, url)]
    packed = F.struct(F.col(order).alias(order), *[F.col(c) for c in others])
    return (df.groupBy(url).agg(F.min(packed).alias("_first"))
            .select(*[F.col(url) if c == url else F.col(f"_first.{c}").alias(c) for c in df.columns]))
