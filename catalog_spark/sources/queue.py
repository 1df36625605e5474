"""Work-queue entries: decode bare-string and JSON-object entries per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_spark.functions.columns import decode_entry

PASARNUSA_DISCOVERY = "pasarnusa_discovery:start_urls"
BELANJAKU_DISCOVERY = "belanjaku_discovery:start_urls"
PASARNUSA_PRODUCTS = "pasarnusa_products:start_urls"
BELANJAKU_PRODUCTS = "belanjaku_products:start_urls"
PRODUCT_QUEUES = (PASARNUSA_PRODUCTS, BELANJAKU_PRODUCTS)


def decode_queue_entries(entries: DataFrame) -> DataFrame:
    """One row per entry: ``(seq, queue, run_id, decoded)``.

    A JSON object gives its ``url`` member, else its ``category_slug`` member; other text
    is the entry stripped of edge white space, and empty text is NULL.
    """
    return entries.select(
        "seq", "queue", "run_id",
        decode_entry("value", ("url", "category_slug")).alias("decoded"),
    )


def read_frontier(entries: DataFrame, queues: tuple[str, ...] | str, keys: tuple[str, ...],
                  alias: str = "value") -> DataFrame:
    """Decoded non-empty entries of the given queues: ``(seq, queue, run_id, <alias>)``."""
    if isinstance(queues, str):
        queues = (queues,)
    return (
        entries.where(F.col("queue").isin(list(queues)))
        .select("seq", "queue", "run_id", decode_entry("value", keys).alias(alias))
        .where(F.col(alias).isNotNull())
    )


def product_requests(entries: DataFrame, queues: tuple[str, ...] | str = PRODUCT_QUEUES) -> DataFrame:
    """Product-stage entries as ``(seq, queue, run_id, url)``; a JSON object gives ``url``."""
    return read_frontier(entries, queues, ("url",), "url")


def discovery_categories(entries: DataFrame, queue: str, keys: tuple[str, ...]) -> DataFrame:
    """Discovery-stage entries of one queue as ``(seq, queue, run_id, value)``."""
    return read_frontier(entries, queue, keys, "value")


def dedupe_first(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """Keep, per ``keys``, the row with the lowest ``order`` (``keys`` plus that column).

    A plain grouped ``min`` combines partially on the map side, so a hot key costs one row
    per task before the shuffle.
    """
    return df.groupBy(*keys).agg(F.min(order).alias(order))


# DuckDB statements of the same results, over the tables registered as views.
_STRIPPED_SQL = "regexp_replace(value, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"

DECODE_QUEUE_ENTRIES_SQL = f"""
WITH s AS (SELECT seq, queue, run_id, {_STRIPPED_SQL} AS v FROM queue_entries),
j AS (SELECT *, starts_with(v, '{{') AND coalesce((CASE WHEN json_valid(v) THEN json_type(v) END) = 'OBJECT', false) AS is_obj FROM s)
SELECT seq, queue, run_id,
  CASE WHEN is_obj THEN
         CASE WHEN json_extract(v, '$.url') IS NOT NULL THEN json_extract_string(v, '$.url')
              WHEN json_extract(v, '$.category_slug') IS NOT NULL THEN json_extract_string(v, '$.category_slug')
         END
       ELSE nullif(v, '') END AS decoded
FROM j
"""

PRODUCT_REQUESTS_SQL = f"""
WITH s AS (SELECT seq, queue, run_id, {_STRIPPED_SQL} AS v FROM queue_entries
           WHERE queue IN ('pasarnusa_products:start_urls', 'belanjaku_products:start_urls')),
d AS (SELECT seq, queue, run_id,
        CASE WHEN starts_with(v, '{{') AND coalesce((CASE WHEN json_valid(v) THEN json_type(v) END) = 'OBJECT', false)
             THEN json_extract_string(v, '$.url') ELSE nullif(v, '') END AS url FROM s)
SELECT * FROM d WHERE url IS NOT NULL
"""

DEDUPE_PRODUCT_URLS_SQL = f"""
SELECT queue, run_id, url, min(seq) AS seq FROM ({PRODUCT_REQUESTS_SQL}) GROUP BY queue, run_id, url
"""

DRY_RUN_CATEGORIES_SQL = f"""
WITH s AS (SELECT seq, run_id, {_STRIPPED_SQL} AS v FROM queue_entries
           WHERE queue = 'pasarnusa_discovery:start_urls'),
d AS (SELECT seq, run_id,
        CASE WHEN starts_with(v, '{{') AND coalesce((CASE WHEN json_valid(v) THEN json_type(v) END) = 'OBJECT', false)
             THEN json_extract_string(v, '$.category_slug') ELSE nullif(v, '') END AS category_slug FROM s)
SELECT run_id, seq, category_slug FROM d WHERE category_slug IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) <= 2
"""
