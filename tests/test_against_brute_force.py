"""Every job against its brute-force Python version on the small folders."""

import os

import pytest

from catalog_spark import jobs
from tests import brute, compare

JSON_COLUMNS = {"extract_page_state": ("value",), "unbatch_responses": ("doc",)}

EXACT = [
    "decode_queue_entries", "product_keys", "dedupe_product_urls", "dry_run_categories",
    "shop_product_counts", "top_shops_by_products", "seed_listing_requests", "load_category_seeds",
    "classify_responses", "stage_counts", "latest_capture_per_request", "retry_queue",
    "capture_outcome_report", "unseen_requests", "match_product_requests", "extract_page_state",
    "pasarnusa_category_leaves", "category_tree_anomalies", "unvisited_leaf_categories",
    "belanjaku_category_links", "decode_listing_requests", "listing_counts", "listing_urls_from_state",
    "listing_urls_from_json", "category_product_counts", "duplicate_discoveries",
    "listing_count_mismatch", "plan_price_bands", "extend_open_band", "split_price_bands",
    "paginate_bands", "missing_listing_pages", "pasarnusa_discovery", "belanjaku_discovery",
    "unbatch_responses", "layout_parent_fields", "variant_rows", "single_product_rows",
    "weight_grams", "parse_price_text", "summary_rows", "selected_options",
    "sibling_variant_requests", "load_product_feed", "feed_reject_lines", "latest_product_per_url",
    "stream_dedupe_urls", "stream_capture_outcomes", "stream_listing_urls", "stream_feed_load",
    "product_price_history", "union_products", "shop_catalog_summary", "write_stage_table", "band_plan_drift", "sibling_coverage",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", EXACT)
def test_job_matches_brute_force(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    jc = JSON_COLUMNS.get(name, ())
    got = compare.spark_rows(df, jc)
    want = compare.brute_rows(getattr(brute, name)(folder), df.columns, jc)
    assert compare.diff(got, want) == ""


def test_batch_bodies_carry_the_keys(spark, folder):
    import json

    got = {(r.run_id, r.batch_id): r for r in jobs.batch_lookups(spark, folder).collect()}
    want = {(b[0], b[1]): b for b in brute.batch_lookups(folder)}
    assert got.keys() == want.keys()
    for k, b in want.items():
        r = got[k]
        assert (r.n, r.first_seq) == (b[2], b[3])
        body = [{"variables": {"shopDomain": o["variables"]["shopDomain"],
                               "productKey": o["variables"]["productKey"]}} for o in json.loads(r.body)]
        assert body == json.loads(b[4])


def test_approximate_counts_are_close(spark, folder):
    got = {(r.run_id, r.marketplace, r.category): r.n_approx
           for r in jobs.approx_distinct_urls_per_category(spark, folder).collect()}
    want = {(a, b, c): n for a, b, c, n in brute.exact_distinct_urls_per_category(folder)}
    assert got.keys() == want.keys()
    for k, n in want.items():
        assert (got[k] == 0) if n == 0 else abs(got[k] - n) <= 0.05 * n


def test_approximate_quantiles_are_close(spark, folder):
    got = {(r.marketplace, r.category): r for r in jobs.approx_listing_price_quantiles(spark, folder).collect()}
    want = {(a, b): (n, p50, p90) for a, b, n, p50, p90 in brute.exact_quantiles(folder)}
    assert got.keys() == want.keys()
    for k, (n, p50, p90) in want.items():
        assert got[k].n == n
        assert abs(got[k].p50 - p50) <= 0.05 * abs(p50)
        assert abs(got[k].p90 - p90) <= 0.05 * abs(p90)
