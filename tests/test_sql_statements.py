"""Jobs against the DuckDB statements kept beside their code."""

import os

import duckdb
import pytest

from catalog_spark import jobs
from catalog_spark.operators import bands, frontier, listings, lookups, reports
from catalog_spark.sources import feeds, queue, seeds
from tests import compare

STATEMENTS = {
    "stage_counts": frontier.STAGE_COUNTS_SQL,
    "classify_responses": frontier.CLASSIFY_RESPONSES_SQL,
    "latest_capture_per_request": frontier.LATEST_CAPTURE_PER_REQUEST_SQL,
    "retry_queue": frontier.RETRY_QUEUE_SQL,
    "capture_outcome_report": frontier.CAPTURE_OUTCOME_REPORT_SQL,
    "decode_queue_entries": queue.DECODE_QUEUE_ENTRIES_SQL,
    "dedupe_product_urls": queue.DEDUPE_PRODUCT_URLS_SQL,
    "dry_run_categories": queue.DRY_RUN_CATEGORIES_SQL,
    "product_keys": lookups.PRODUCT_KEYS_SQL,
    "shop_product_counts": reports.SHOP_PRODUCT_COUNTS_SQL,
    "top_shops_by_products": reports.TOP_SHOPS_BY_PRODUCTS_SQL,
    "load_category_seeds": seeds.LOAD_CATEGORY_SEEDS_SQL,
    "feed_reject_lines": feeds.FEED_REJECT_LINES_SQL,
    "decode_listing_requests": listings.DECODE_LISTING_REQUESTS_SQL,
    "seed_listing_requests": bands.SEED_LISTING_REQUESTS_SQL,
}
TABLES = ["captures", "queue_entries", "category_pages", "category_seeds", "feed_lines"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    rel = con.sql(STATEMENTS[name])
    want = [list(r) for r in rel.fetchall()]
    got = compare.spark_rows(df.select(*rel.columns))
    assert compare.diff(got, want) == ""
