"""Physical plans: Python only where HTML is read, no cartesian products, pushed filters,
and results that do not depend on partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from catalog_spark import jobs
from catalog_spark.functions.ordering import index_within
from tests import compare

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
HTML_JOBS = {"listing_counts", "belanjaku_category_links", "split_price_bands", "paginate_bands",
             "missing_listing_pages", "pasarnusa_discovery", "listing_count_mismatch",
             "pasarnusa_catalog_run"}
PLAIN_JOBS = ["union_products", "pasarnusa_product_rows", "belanjaku_product_rows", "summary_rows",
              "variant_rows", "plan_price_bands", "extend_open_band", "category_product_counts",
              "capture_outcome_report", "latest_capture_per_request", "unseen_requests",
              "batch_lookups", "load_product_feed", "extract_page_state", "pasarnusa_category_leaves",
              "belanjaku_discovery", "belanjaku_catalog_run", "listing_urls_from_state"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_and_no_cartesian_product(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", sorted(HTML_JOBS))
def test_html_jobs_have_no_cartesian_product(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, folder):
    plan = plan_of(jobs.stage_counts(spark, folder))
    assert "body" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = plan_of(jobs.summary_rows(spark, folder))
    assert "PushedFilters: [" in plan and "EqualTo(marketplace,belanjaku)" in plan


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).cast("string").alias("g"), (F.col("id") * 7 % 5003).alias("o"))
    a = index_within(df, "g", "o", partitions=2).collect()
    b = index_within(df.repartition(13), "g", "o", partitions=11).collect()
    assert sorted(tuple(r) for r in a) == sorted(tuple(r) for r in b)
    for g in ("0", "1", "2"):
        rows = sorted((r.o, r.idx) for r in a if r.g == g)
        assert [i for _, i in rows] == list(range(len(rows)))


def test_jobs_do_not_depend_on_shuffle_partitions(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = compare.spark_rows(jobs.batch_lookups(spark, folder))
        b = compare.spark_rows(jobs.pasarnusa_discovery(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert compare.diff(compare.spark_rows(jobs.batch_lookups(spark, folder)), a) == ""
        assert compare.diff(compare.spark_rows(jobs.pasarnusa_discovery(spark, folder)), b) == ""
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_hot_groups_are_reduced_before_the_shuffle(spark, folder):
    plan = plan_of(jobs.dry_run_categories(spark, folder))
    before_exchange = plan.split("Exchange")[-1]
    assert "WindowGroupLimit" in before_exchange
    plan = plan_of(jobs.shop_product_counts(spark, folder))
    assert "partial_count" in plan
    plan = plan_of(jobs.latest_capture_per_request(spark, folder))
    assert "partial_max" in plan and "Window" not in plan
