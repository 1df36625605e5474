"""Monitoring and validation reports over captured listings and queues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catalog_spark.operators.bands import lowest_price_items
from catalog_spark.operators.categories import category_state, leaf_categories
from catalog_spark.operators.lookups import PRODUCT_KEYS_SQL
from catalog_spark.operators.listings import (
    band_of_url, discovery_captures, listed_count_from_state, listed_count_json, listed_urls,
    listing_counts,
)
from catalog_spark.profiles import BELANJAKU, PASARNUSA

# Sketch size of the approximate distinct count: 2^14 buckets, about 0.8% relative
# standard error, and exact coupon lists while a group is small.
DISTINCT_LG_K = 14
# Accuracy of approximate quantiles: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def latest_ok_listings(captures: DataFrame) -> DataFrame:
    """Per run, the latest status-200 discovery capture of each URL:
    ``(run_id, url, page_key, seq)``. Only capture heads are shuffled."""
    return (
        discovery_captures(captures, (200,))
        .select("run_id", "url", "seq", "page_key")
        .groupBy("run_id", "url")
        .agg(F.max(F.struct("seq", "page_key")).alias("l"))
        .select("run_id", "url", "l.page_key", "l.seq")
    )


def page_urls(captures: DataFrame) -> DataFrame:
    """``(page_key, pos, url)`` of products listed by every status-200 discovery capture,
    parsed where the capture is stored; copies collapse on the small rows."""
    pages = discovery_captures(captures, (200,)).select("page_key", "marketplace", "body")
    return listed_urls(pages, ("page_key", "marketplace")).select("page_key", "pos", "url").dropDuplicates(
        ["page_key", "pos"])


def category_product_counts(captures: DataFrame) -> DataFrame:
    """Distinct listed products and listing pages per (run_id, marketplace, category)."""
    latest = latest_ok_listings(captures)
    heads = discovery_captures(captures, (200,)).select("page_key", "marketplace").dropDuplicates(["page_key"])
    pages = latest.join(heads, "page_key").select(
        "run_id", "marketplace", "page_key", band_of_url(F.col("marketplace"), F.col("url"))[0])
    listed = page_urls(captures)
    n_pages = pages.groupBy("run_id", "marketplace", "category").agg(F.count(F.lit(1)).alias("n_pages"))
    n_products = (
        pages.join(listed, "page_key")
        .groupBy("run_id", "marketplace", "category")
        .agg(F.count_distinct("url").alias("n_products"))
    )
    return (
        n_pages.join(n_products, ["run_id", "marketplace", "category"], "left")
        .select("run_id", "marketplace", "category", "n_pages",
                F.coalesce(F.col("n_products"), F.lit(0)).cast("bigint").alias("n_products"))
    )


def approx_distinct_urls_per_category(captures: DataFrame) -> DataFrame:
    """HyperLogLog sketch estimate of distinct listed URLs per (run_id, marketplace,
    category) over every status-200 listing page; a group with no URLs gives 0.

    Sketches combine on the map side, so each task ships one small sketch per group.
    """
    pages = discovery_captures(captures, (200,)).select(
        "page_key", "run_id", "marketplace", "body", band_of_url()[0])
    keep = ("run_id", "marketplace", "category")
    urls = listed_urls(pages, ("page_key", *keep)).select(*keep, "url")
    groups = pages.select(*keep, F.lit(None).cast("string").alias("url"))
    return (
        urls.unionByName(groups)
        .groupBy(*keep)
        .agg(F.hll_sketch_agg("url", DISTINCT_LG_K).alias("sketch"))
        .select(*keep, F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("n_approx"))
    )


def approx_listing_price_quantiles(items: DataFrame) -> DataFrame:
    """Exact item count and approximate median and 90th percentile of listed prices per
    (marketplace, category)."""
    per_item = lowest_price_items(items)
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        per_item.groupBy("marketplace", "category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("marketplace", "category", "n", F.col("q")[0].cast("double").alias("p50"),
                F.col("q")[1].cast("double").alias("p90"))
    )


def duplicate_discoveries(captures: DataFrame) -> DataFrame:
    """Product URLs a run's latest listing pages show more than once."""
    latest = latest_ok_listings(captures).select("run_id", "page_key")
    return (
        latest.join(page_urls(captures), "page_key")
        .groupBy("run_id", "url")
        .agg(F.count(F.lit(1)).alias("n_listings"), F.count_distinct("page_key").alias("n_pages"))
        .where(F.col("n_listings") >= 2)
    )


def listing_count_mismatch(captures: DataFrame) -> DataFrame:
    """Listing pages whose number of listed products differs from what the reported count
    and page number imply."""
    pages = discovery_captures(captures, (200,))
    size = F.when(F.col("marketplace") == PASARNUSA.marketplace, F.lit(PASARNUSA.page_size)).otherwise(
        F.lit(BELANJAKU.page_size))
    listed = F.when(F.col("marketplace") == PASARNUSA.marketplace, listed_count_from_state("body")).otherwise(
        listed_count_json("body"))
    facts = pages.select("page_key", "marketplace", "url", band_of_url()[3], listed.cast("bigint").alias("listed"))
    counts = listing_counts(pages)
    expected = F.greatest(F.lit(0), F.least(size, F.col("n") - (F.col("page") - 1) * size)).cast("bigint")
    return (
        facts.dropDuplicates(["page_key"])
        .join(counts.where(F.col("n").isNotNull()), "page_key")
        .select("page_key", "marketplace", "url", expected.alias("expected"), "listed")
        .where(F.col("expected") != F.col("listed"))
    )


def latest_tree_leaves(pages: DataFrame) -> DataFrame:
    """Distinct leaf slugs of the latest pasarnusa category page that has leaves (by
    ``fetched_at``, then ``page_key``) as ``(marketplace, slugs)``: one row, bounded by
    the size of one page's tree."""
    src = pages.where((F.col("marketplace") == PASARNUSA.marketplace) & (F.col("status") == 200)
                      & F.col("html").isNotNull())
    state = category_state(src.select("page_key", F.col("html").alias("page")))
    leaves = leaf_categories(state)
    per_page = leaves.groupBy("page_key").agg(F.collect_set("category_slug").alias("slugs"))
    stamped = per_page.join(src.select("page_key", "fetched_at").dropDuplicates(["page_key"]), "page_key")
    return stamped.groupBy().agg(F.max(F.struct("fetched_at", "page_key", "slugs")).alias("t")).select(
        F.lit(PASARNUSA.marketplace).alias("marketplace"), F.col("t.slugs").alias("slugs"))


def unvisited_leaf_categories(pages: DataFrame, captures: DataFrame) -> DataFrame:
    """Per run with pasarnusa discovery captures, leaves of the current tree that the run
    never requested."""
    disc = captures.where((F.col("marketplace") == PASARNUSA.marketplace) & (F.col("stage") == "discovery"))
    runs = disc.select("run_id", "marketplace").distinct()
    visited = disc.select("run_id", band_of_url()[0].alias("category_slug")).distinct()
    wanted = runs.join(latest_tree_leaves(pages), "marketplace").select(
        "run_id", F.explode("slugs").alias("category_slug"))
    return wanted.join(visited, ["run_id", "category_slug"], "left_anti")


def shop_product_counts(keys: DataFrame) -> DataFrame:
    """Distinct product keys per (run_id, shop_domain). Spark's distinct aggregation
    shuffles on (run, shop, product) first, so a dominant shop spreads over many tasks."""
    return (
        keys.where(F.col("shop_domain").isNotNull() & F.col("product_key").isNotNull())
        .groupBy("run_id", "shop_domain")
        .agg(F.count_distinct("product_key").alias("n_products"))
    )


def top_shops_by_products(keys: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` shops with most distinct product keys over all runs; ties by shop name.

    ``orderBy(...).limit(k)`` runs as a per-task top-k before one small merge.
    """
    counts = (
        keys.where(F.col("shop_domain").isNotNull() & F.col("product_key").isNotNull())
        .groupBy("shop_domain").agg(F.count_distinct("product_key").alias("n_products"))
    )
    top = counts.orderBy(F.col("n_products").desc(), F.col("shop_domain").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_products").desc(), F.col("shop_domain").asc()))
    return top.select(rank.cast("int").alias("rank"), "shop_domain", "n_products")


def last_entries(df: DataFrame, group: str, order: str, n: int) -> DataFrame:
    """The ``n`` rows with the highest ``order`` per ``group``.

    ``row_number() <= n`` lets Spark insert a partial per-task limit before the shuffle, so
    each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


# DuckDB statements of the same results, over the tables registered as views; they build on
# the product keys statement.
SHOP_PRODUCT_COUNTS_SQL = f"""
WITH k AS ({PRODUCT_KEYS_SQL})
SELECT q.run_id, k.shop_domain, count(DISTINCT k.product_key) AS n_products
FROM k JOIN queue_entries q USING (seq)
WHERE k.shop_domain IS NOT NULL AND k.product_key IS NOT NULL
GROUP BY q.run_id, k.shop_domain
"""

TOP_SHOPS_BY_PRODUCTS_SQL = f"""
WITH k AS ({PRODUCT_KEYS_SQL}),
c AS (SELECT shop_domain, count(DISTINCT product_key) AS n_products FROM k
      WHERE shop_domain IS NOT NULL AND product_key IS NOT NULL GROUP BY shop_domain)
SELECT CAST(row_number() OVER (ORDER BY n_products DESC, shop_domain ASC) AS INTEGER) AS rank,
       shop_domain, n_products
FROM c ORDER BY rank LIMIT 10
"""


def sample_tail(df: DataFrame, n: int = 2, order: str = "seq") -> DataFrame:
    """The last ``n`` rows by ``order``: the dry-run slice. A per-task top-k runs before one
    small merge, so this never sorts the whole input."""
    return df.orderBy(F.col(order).desc()).limit(n)


def product_price_history(rows: DataFrame) -> DataFrame:
    """Price and stock of every product in each feed stamp, with the change since the
    product's previous stamp.

    Rows are first reduced to one per (marketplace, url, stamp), the last line of the
    greatest path in that stamp, by a map-side-combining ``max``; the window then runs over
    one product's stamps, whose number is bounded by the number of feed runs, not by the
    data size.
    """
    from catalog_spark.sources.feeds import feed_stamp

    per_stamp = (
        rows.where(F.col("url").isNotNull() & F.col("marketplace").isNotNull())
        .select("marketplace", "url", feed_stamp(F.col("path")).alias("stamp"),
                F.struct("path", "line_no", "price", "stock").alias("r"))
        .groupBy("marketplace", "url", "stamp").agg(F.max("r").alias("r"))
        .select("marketplace", "url", "stamp", "r.price", "r.stock")
    )
    w = Window.partitionBy("marketplace", "url").orderBy("stamp")
    prev = F.lag("price").over(w)
    return per_stamp.select(
        "marketplace", "url", "stamp", "price", "stock", prev.alias("previous_price"),
        (F.col("price") - prev).alias("price_change"),
        F.row_number().over(w).cast("int").alias("version"),
    )


def shop_catalog_summary(products: DataFrame) -> DataFrame:
    """Per (marketplace, shop_domain): products, price range and mean, and total stock, from one
    row per product URL. A dominant shop is combined on the map side before the shuffle."""
    return (
        products.where(F.col("shop_domain").isNotNull())
        .groupBy("marketplace", "shop_domain")
        .agg(F.count(F.lit(1)).alias("n_products"),
             F.min("price").alias("min_price"), F.max("price").alias("max_price"),
             F.avg("price").alias("mean_price"), F.sum("stock").alias("total_stock"))
    )


def band_plan_drift(walked: DataFrame, planned: DataFrame) -> DataFrame:
    """Bands where a run's walk and the plan from its listed prices disagree.

    ``walked`` and ``planned`` carry ``run_id, marketplace, category, lo, hi, n``. Rows are
    ``walk_only``, ``plan_only`` or ``count_differs``, with both counts.
    """
    keys = ["run_id", "marketplace", "category", "lo", "hi"]
    both = walked.withColumnRenamed("n", "walk_n").join(planned.withColumnRenamed("n", "plan_n"), keys, "full")
    status = (F.when(F.col("plan_n").isNull(), F.lit("walk_only")).when(F.col("walk_n").isNull(), F.lit("plan_only"))
              .when(F.col("walk_n") != F.col("plan_n"), F.lit("count_differs")))
    return both.select(*keys, "walk_n", "plan_n", status.alias("status")).where(F.col("status").isNotNull())


def sibling_coverage(captures: DataFrame) -> DataFrame:
    """Per run: distinct sibling summary URLs that first-hop summaries ask for, and how many
    of them the run captured successfully, captured only with errors, or never requested."""
    from catalog_spark.operators.frontier import match_requests
    from catalog_spark.operators.summary import sibling_variant_requests

    gets = captures.where((F.col("marketplace") == "belanjaku") & (F.col("stage") == "products"))
    heads = gets.select("page_key", "run_id").dropDuplicates(["page_key"])
    wanted = (
        sibling_variant_requests(gets).join(heads, "page_key")
        .groupBy("run_id", "url").agg(F.min("page_key").alias("seq"))
    )
    good = match_requests(wanted, gets.where("status between 200 and 299")).where("page_key is not null")
    matched = match_requests(wanted, gets).join(
        good.select("run_id", "url", F.lit(True).alias("good")), ["run_id", "url"], "left")
    ok = F.coalesce("good", F.lit(False))
    return matched.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_siblings"),
        F.count_if(ok).alias("n_captured"),
        F.count_if(F.col("status").isNotNull() & ~ok).alias("n_failed"),
        F.count_if(F.col("status").isNull()).alias("n_missing"),
    )
