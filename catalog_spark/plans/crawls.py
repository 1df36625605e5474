"""Whole crawls: start a run, compare it with the one before, and trace what it found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catalog_spark.operators import categories as C
from catalog_spark.operators import frontier as FR
from catalog_spark.operators import layout as L
from catalog_spark.operators import lookups as LK
from catalog_spark.operators.listings import band_of_url, discovery_captures, listed_urls, listing_counts
from catalog_spark.operators.summary import summary_documents
from catalog_spark.plans import discovery as D
from catalog_spark.profiles import BELANJAKU, PASARNUSA
from catalog_spark.session import materialize
from catalog_spark.sources import queue as Q
from catalog_spark.sources import seeds as SD
from catalog_spark.sources import stage as ST


def _of_latest_page(found: DataFrame, pages: DataFrame, value: str, *group: str) -> DataFrame:
    """Values of the latest page, per ``group`` of pages, among those that give any."""
    heads = pages.select("page_key", "fetched_at", *(F.col(c).alias(f"_{c}") for c in group)).dropDuplicates(["page_key"])
    useful = materialize(found.select("page_key", F.col(value).alias("value")).where(F.col("value") != "").distinct())
    dated = useful.join(heads, "page_key")
    latest = dated.groupBy(*(f"_{c}" for c in group)).agg(F.max(F.struct("fetched_at", "page_key")).alias("l"))
    return useful.join(latest.select("l.page_key"), "page_key", "left_semi").select("value")


def crawl_entries(category_pages: DataFrame, seeds: DataFrame, run_id: str) -> DataFrame:
    """Discovery queue entries of a new run: ``(run_id, queue, seq, value)``, each value once.

    pasarnusa starts from the leaves of the latest category tree that has any, belanjaku from
    the seed list and the links of each category page's latest useful capture. A failed newest
    capture therefore never empties a queue.
    """
    good = category_pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    trees = good.where(F.col("marketplace") == PASARNUSA.marketplace)
    leaves = C.leaf_categories(C.category_state(trees.select("page_key", F.col("html").alias("page"))))
    slugs = _of_latest_page(leaves, trees, "category_slug")
    links = _of_latest_page(C.category_links(good), good, "url", "url")
    urls = links.unionByName(SD.load_category_seeds(seeds).select(F.col("url").alias("value")))
    parts = [SD.seeds_as_queue_entries(values.distinct().select(F.col("value").alias("url")), run_id, queue)
             for values, queue in ((slugs, Q.PASARNUSA_DISCOVERY), (urls, Q.BELANJAKU_DISCOVERY))]
    return parts[0].unionByName(parts[1])


def seed_crawl_run(category_pages: DataFrame, seeds: DataFrame, run_id: str, stage_root: str) -> DataFrame:
    """Store a new run's entries as its discovery stage input and read them back: ``(queue, value)``.

    A rerun replaces the entries of that run only.
    """
    entries = crawl_entries(category_pages, seeds, run_id)
    ST.write_stage(ST.stage_rows(entries.withColumnRenamed("value", "decoded")), stage_root)
    stored = ST.read_stage(category_pages.sparkSession, stage_root).where(F.col("run_id") == run_id)
    return stored.select(F.concat("stage", F.lit(":start_urls")).alias("queue"), "value")


def listing_changes(captures: DataFrame, max_price: int = PASARNUSA.max_price) -> DataFrame:
    """Products that appeared in or vanished from a category between successive complete crawls:
    ``(run_id, marketplace, category, url, change)``, with the later crawl's run.

    A crawl is complete if the first pages of both seeded price bands report a count and its
    pages list at least as many products; others are passed over, so a failed page never makes
    products vanish. Each listed URL votes for its own crawl and against the next one, and the
    votes are counted in one aggregation instead of joining crawls with each other.
    """
    crawl = ["run_id", "marketplace", "category"]
    category, lo, hi, page = band_of_url()
    heads = discovery_captures(captures).select(
        "page_key", "run_id", "marketplace", category, lo, hi, page, "fetched_at",
        ((F.col("status") == 200) & F.col("body").isNull()).alias("hollow")).where(F.col("category").isNotNull())
    listed = listed_urls(
        discovery_captures(captures, (200,)).select("run_id", "marketplace", category, hi.isNull().alias("open"), "body"),
        (*crawl, "open"))
    listed = materialize(listed.where(F.col("url").isNotNull() & F.col("category").isNotNull()).select(
        *crawl, "open", "url").distinct())

    first = heads.where(~F.col("hollow") & (F.col("page") == 1) & (
        ((F.col("lo") == 0) & (F.col("hi") == max_price)) | ((F.col("lo") == max_price) & F.col("hi").isNull())))
    counted = (
        first.select("page_key", *crawl, F.col("hi").isNull().alias("open")).distinct()
        .join(listing_counts(captures), "page_key").groupBy(*crawl, "open").agg(F.max("n").alias("n"))
        .where(F.col("n").isNotNull())
    )
    shown = listed.groupBy(*crawl, "open").agg(F.count(F.lit(1)).alias("shown"))
    complete = (
        counted.join(shown, [*crawl, "open"], "left").where(F.coalesce("shown", F.lit(0)) >= F.col("n"))
        .groupBy(*crawl).count().where(F.col("count") == 2)
    )
    dates = heads.groupBy(*crawl).agg(F.max("fetched_at").alias("at"))
    order = Window.partitionBy("marketplace", "category").orderBy("at", "run_id")  # one row for each crawl
    crawls = complete.join(dates, crawl).select(
        *crawl, F.lag("run_id").over(order).alias("before"), F.lead("run_id").over(order).alias("after"))

    votes = F.filter(F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("run_id")).alias("run_id"), F.lit("new").alias("change")),
        F.struct(F.col("after").alias("run_id"), F.lit("gone").alias("change"))), lambda v: v["run_id"].isNotNull())
    return (
        listed.select(*crawl, "url").distinct().join(crawls, crawl)
        .select("marketplace", "category", "url", F.explode(votes).alias("v"))
        .groupBy("v.run_id", "marketplace", "category", "url")
        .agg(F.count(F.lit(1)).alias("n"), F.min("v.change").alias("change")).where(F.col("n") == 1)
        .select(*crawl, "url", "change")
    )


def trace_discovered_products(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Where each discovered product got to: ``(run_id, marketplace, url, n_lookups, outcome)``.

    ``ok``: a lookup of any run gave a product row. ``no_rows``: a lookup was answered, without a
    row. ``failed``: all lookups failed. ``unfetched``: there was none. Lookups are reduced to one
    row per product before they meet the discovered URLs.
    """
    products = captures.where(F.col("stage") == "products")
    heads = products.select("page_key", "marketplace", "method", "url", (FR.outcome() != "error").alias("answered"))

    def reached(lookups: DataFrame, *key: str) -> DataFrame:
        level = F.when(F.col("found"), 3).when(F.col("answered"), 2).otherwise(1)
        return lookups.groupBy(*key).agg(F.count_distinct("page_key").alias("n"), F.max(level).alias("level"))

    summaries = summary_documents(products).select("page_key", F.lit(True).alias("found")).distinct()
    gets = heads.where((F.col("marketplace") == BELANJAKU.marketplace) & (F.col("method") == "GET")).distinct()
    by_url = reached(gets.join(summaries, "page_key", "left"), "url")

    rows = L.layout_product_rows(L.layout_documents(products)).select("page_key", "pos", F.lit(True).alias("found")).distinct()
    posts = products.where((F.col("marketplace") == PASARNUSA.marketplace) & (F.col("method") == "POST"))
    asked = LK.request_keys(posts).distinct().join(heads.select("page_key", "answered").distinct(), "page_key")
    by_key = reached(asked.join(rows, ["page_key", "pos"], "left"), "shop_domain", "product_key")

    found = LK.product_keys(D.discovery(captures, entries, PASARNUSA)).join(by_key, ["shop_domain", "product_key"], "left")
    parts = [(found, PASARNUSA), (D.discovery(captures, entries, BELANJAKU).join(by_url, "url", "left"), BELANJAKU)]
    outcome = (F.when(F.col("level") == 3, "ok").when(F.col("level") == 2, "no_rows")
               .when(F.col("level") == 1, "failed").otherwise("unfetched"))
    pn, bl = (x.select("run_id", F.lit(p.marketplace).alias("marketplace"), "url",
                       F.coalesce("n", F.lit(0)).alias("n_lookups"), outcome.alias("outcome")) for x, p in parts)
    return pn.unionByName(bl)
