"""Discovery: from seeded categories, through captured listing pages, to product URLs.

A crawl starts two bands per category, reads each band's page-1 count, halves bounded
bands over the cap, and pages through the rest. Over captured pages the same walk is a
fixed-depth computation: a band is reached when its category was seeded for the run and
every ancestor on its fixed halving path was captured with a count that forced a split.
That is one explode of short ancestor paths and one equi-join against the page-1 counts,
with no recursion and no driver loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_spark.functions.columns import decode_entry, last_segment
from catalog_spark.operators.bands import (
    bounded_ancestors, cap_of, listing_url, open_ancestors, page_cap_of, seed_bands,
)
from catalog_spark.operators.listings import band_of_url, discovery_captures, listed_urls, listing_counts
from catalog_spark.operators.pagestate import page_state_rejects, state_reason
from catalog_spark.profiles import BELANJAKU, PASARNUSA, Profile
from catalog_spark.session import materialize
from catalog_spark.sources.queue import BELANJAKU_DISCOVERY, PASARNUSA_DISCOVERY, discovery_categories

BAND_KEYS = ["run_id", "marketplace", "category", "lo", "hi_key"]


def _hi_key():
    """Join key for an upper bound; an open bound (NULL) becomes -1."""
    return F.coalesce(F.col("hi"), F.lit(-1).cast("bigint")).alias("hi_key")


def seeded_categories(entries: DataFrame, profile: Profile) -> DataFrame:
    """``(run_id, marketplace, category)`` seeded by the run's discovery queue.

    pasarnusa entries are slugs (a JSON object gives ``category_slug``); belanjaku
    entries are category URLs (a JSON object gives ``url``) whose last path piece is the
    category.
    """
    if profile is PASARNUSA:
        value = decode_entry("value", ("category_slug",))
        queue = PASARNUSA_DISCOVERY
    else:
        value = last_segment(decode_entry("value", ("url",)))
        queue = BELANJAKU_DISCOVERY
    return (
        entries.where(F.col("queue") == queue)
        .select("run_id", F.lit(profile.marketplace).alias("marketplace"), value.alias("category"))
        .where(F.col("category").isNotNull())
        .distinct()
    )


def page_statuses(profile: Profile) -> tuple[int, ...]:
    return (200,) if profile is PASARNUSA else (200, 422)


def latest_pages(captures: DataFrame, profile: Profile) -> DataFrame:
    """Per run and URL, the latest discovery capture with a usable status, decoded into
    ``(run_id, marketplace, url, page_key, seq, status, category, lo, hi, page, hi_key)``."""
    heads = (
        captures.where((F.col("marketplace") == profile.marketplace) & (F.col("stage") == "discovery")
                       & F.col("status").isin(list(page_statuses(profile))))
        .select("run_id", "url", "seq", "page_key", "status")
    )
    latest = heads.groupBy("run_id", "url").agg(F.max(F.struct("seq", "page_key", "status")).alias("l"))
    return latest.select(
        "run_id", F.lit(profile.marketplace).alias("marketplace"), "url",
        F.col("l.page_key").alias("page_key"), F.col("l.seq").alias("seq"),
        F.col("l.status").alias("status"),
        *band_of_url(F.lit(profile.marketplace), F.col("url")),
    ).withColumn("hi_key", _hi_key())


def first_page_counts(captures: DataFrame, pages: DataFrame, profile: Profile) -> DataFrame:
    """Page-1 count per band of a run: ``BAND_KEYS`` plus ``hi, n, page_count``.

    Only page-1 captures are parsed for counts. When several URLs decode to one band, the
    latest capture counts.
    """
    firsts = pages.where(F.col("page") == 1)
    page1 = captures.where(
        (F.col("marketplace") == profile.marketplace) & (F.col("stage") == "discovery")
        & F.col("status").isin(list(page_statuses(profile)))
        & (band_of_url(F.lit(profile.marketplace), F.col("url"))[3] == 1))
    counts = listing_counts(page1, (profile.marketplace,))
    return (
        firsts.join(counts, "page_key", "left")
        .groupBy(*BAND_KEYS)
        .agg(F.max(F.struct("seq", "hi", "n", "page_count")).alias("c"))
        .select(*BAND_KEYS, "c.hi", "c.n", "c.page_count")
    )


def splits(marketplace, lo, hi, n):
    """Whether a band's page-1 count makes the walk go below it.

    A bounded band over the cap with ``lo < hi`` is halved. belanjaku also follows an
    overflowing open band to ``[2 * lo, open)``; pasarnusa only logs it.
    """
    over = n > cap_of(marketplace)
    bounded = hi.isNotNull() & (lo < hi)
    open_follow = hi.isNull() & (marketplace == BELANJAKU.marketplace)
    return over & (bounded | open_follow)


def reachable_bands(counts: DataFrame, seeds: DataFrame, profile: Profile) -> DataFrame:
    """Bands of ``counts`` that the walk from the seeded categories reaches."""
    m = profile.max_price
    anc = F.when(F.col("hi").isNull(), open_ancestors(F.col("lo"), m)).otherwise(
        bounded_ancestors(F.col("lo"), F.col("hi"), m))
    bands = counts.join(seeds, ["run_id", "marketplace", "category"], "left_semi").withColumn("anc", anc).where(
        F.col("anc").isNotNull())
    steps = bands.select(*BAND_KEYS, F.size("anc").alias("depth"), F.explode("anc").alias("a")).select(
        *BAND_KEYS, "depth", F.col("a.lo").alias("alo"),
        F.coalesce(F.col("a.hi"), F.lit(-1).cast("bigint")).alias("ahi_key"))
    parents = counts.select(
        "run_id", "marketplace", "category", F.col("lo").alias("alo"), F.col("hi_key").alias("ahi_key"),
        splits(F.col("marketplace"), F.col("lo"), F.col("hi"), F.col("n")).alias("went_down"))
    passed = (
        steps.join(parents, ["run_id", "marketplace", "category", "alo", "ahi_key"])
        .where("went_down")
        .groupBy(*BAND_KEYS).agg(F.count(F.lit(1)).alias("ok"))
    )
    return (
        bands.join(passed, BAND_KEYS, "left")
        .where(F.coalesce(F.col("ok"), F.lit(0)) == F.size("anc"))
        .drop("anc", "ok")
    )


def paged_bands(reached: DataFrame) -> DataFrame:
    """Reached bands that are paged, with ``last`` page: all but halved bounded bands."""
    halved = (F.col("n") > cap_of(F.col("marketplace"))) & F.col("hi").isNotNull() & (F.col("lo") < F.col("hi"))
    last = F.least(F.col("page_count"), page_cap_of(F.col("marketplace")).cast("bigint")).cast("int")
    return reached.where(~F.coalesce(halved, F.lit(False)) & (F.col("n") > 0)).withColumn("last", last).where(
        F.col("last") >= 1)


def counted_pages(paged: DataFrame, pages: DataFrame) -> DataFrame:
    """Captured pages whose page number falls in a paged band's range."""
    return pages.join(paged.select(*BAND_KEYS, "last"), BAND_KEYS).where(
        (F.col("page") >= 1) & (F.col("page") <= F.col("last")))


def discovery(captures: DataFrame, entries: DataFrame, profile: Profile) -> DataFrame:
    """``(run_id, url, seq)``: each distinct product URL a run's walk collects, with the
    lowest ``seq`` of a counted page that lists it.

    The latest-page table and the page-1 counts are small and each feeds two branches, so
    they are materialized once in the shared checkpoint folder.
    """
    pages = materialize(latest_pages(captures, profile))
    counts = materialize(first_page_counts(captures, pages, profile))
    reached = reachable_bands(counts, seeded_categories(entries, profile), profile)
    counted = counted_pages(paged_bands(reached), pages).select("page_key", "run_id", "seq")
    listing = captures.where(
        (F.col("marketplace") == profile.marketplace) & (F.col("stage") == "discovery")
        & (F.col("status") == 200)).select("page_key", "marketplace", "body")
    urls = listed_urls(listing, ("page_key", "marketplace")).select("page_key", "url").dropDuplicates(
        ["page_key", "url"])
    return (
        counted.join(urls, "page_key")
        .groupBy("run_id", "url").agg(F.min("seq").alias("seq"))
    )


def overflow_bands(captures: DataFrame, entries: DataFrame, profile: Profile) -> DataFrame:
    """Reached bands over the cap that cannot be halved: the log of bands whose range is
    too wide for the site's paging."""
    pages = materialize(latest_pages(captures, profile))
    counts = materialize(first_page_counts(captures, pages, profile))
    reached = reachable_bands(counts, seeded_categories(entries, profile), profile)
    over = (F.col("n") > cap_of(F.col("marketplace"))) & ~(F.col("hi").isNotNull() & (F.col("lo") < F.col("hi")))
    return reached.where(over).select("run_id", "marketplace", "category", "lo", "hi", "n")


def discovery_rejects(captures: DataFrame, profile: Profile) -> DataFrame:
    """Counted-candidate listing pages whose state is unusable (pasarnusa)."""
    pages = captures.where(
        (F.col("marketplace") == profile.marketplace) & (F.col("stage") == "discovery")
        & (F.col("status") == 200)).select("page_key", F.col("body").alias("page"))
    return page_state_rejects(pages)


def band_pages(first_pages: DataFrame) -> DataFrame:
    """Listing URLs for pages 1..min(page_count, page cap) of accept and overflow bands."""
    last = F.least(F.col("page_count"), page_cap_of(F.col("marketplace")).cast("bigint")).cast("int")
    return (
        first_pages.where(F.col("action").isin("accept", "overflow") & (F.col("n") > 0) & (last >= 1))
        .withColumn("page", F.explode(F.sequence(F.lit(1), last)))
        .withColumn("url", listing_url(F.col("marketplace"), F.col("category"), F.col("lo"),
                                       F.col("hi"), F.col("page")))
    )


def walk_bands(captures: DataFrame, entries: DataFrame, profile: Profile) -> DataFrame:
    """Final bounded bands of each run's walk: reached, not halved, with items:
    ``(run_id, marketplace, category, lo, hi, n)``."""
    pages = materialize(latest_pages(captures, profile))
    counts = materialize(first_page_counts(captures, pages, profile))
    reached = reachable_bands(counts, seeded_categories(entries, profile), profile)
    halved = (F.col("n") > cap_of(F.col("marketplace"))) & (F.col("lo") < F.col("hi"))
    return reached.where(F.col("hi").isNotNull() & (F.col("n") > 0) & ~halved).select(
        "run_id", "marketplace", "category", "lo", "hi", "n")


def usable_pages(captures: DataFrame) -> DataFrame:
    """Listing pages that a run has, with what the latest usable capture reports: ``BAND_KEYS``, ``page, hi, n,
    page_count``. A pasarnusa page also needs its state. Bodies are parsed in place; only heads are shuffled."""
    pages = discovery_captures(captures, (200, 422))
    counts = listing_counts(captures).where(F.col("n").isNotNull() & F.col("page_count").isNotNull())
    heads = pages.select("page_key", "run_id", "marketplace", "seq", *band_of_url()).dropDuplicates(["page_key"]).join(counts, "page_key")
    stateful = pages.where((F.col("marketplace") == PASARNUSA.marketplace) & state_reason("body").isNull()).select("page_key")
    own = F.col("marketplace") == PASARNUSA.marketplace
    usable = heads.where(own).join(stateful, "page_key", "left_semi").unionByName(heads.where(~own))
    return usable.withColumn("hi_key", _hi_key()).groupBy(*BAND_KEYS, "page").agg(
        F.max(F.struct("seq", "hi", "n", "page_count")).alias("last")).select(*BAND_KEYS, "page", "last.hi", "last.n", "last.page_count")


def next_requests(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The listing pages that each unfinished run must request next: ``run_id, marketplace, category, lo, hi, page, url``.

    These are the first pages of bands that the walk has come to but not seen, either a category's first two or the
    halves of a band over the cap, and the missing pages of bands that it settled on. Fetching them and asking
    again ends with no rows.
    """
    pages = materialize(usable_pages(captures))
    firsts = pages.where("page = 1").drop("page")
    due = []
    for profile, queue in ((PASARNUSA, PASARNUSA_DISCOVERY), (BELANJAKU, BELANJAKU_DISCOVERY)):
        value = F.col("value") if profile is PASARNUSA else last_segment("value")
        seeds = discovery_categories(entries, queue, ("category_slug", "url")).select(
            "run_id", F.lit(profile.marketplace).alias("marketplace"), value.alias("category")).distinct()
        reached = materialize(reachable_bands(firsts.where(F.col("marketplace") == profile.marketplace), seeds, profile))
        down = splits(F.col("marketplace"), F.col("lo"), F.col("hi"), F.col("n"))
        open_, middle = F.col("hi").isNull(), F.floor((F.col("lo") + F.col("hi")) / 2).cast("bigint")

        def band(lo, hi):
            return F.struct(lo.cast("bigint").alias("lo"), hi.cast("bigint").alias("hi"))
        below = F.when(open_, F.array(band(F.col("lo") * 2, F.lit(None)))).otherwise(
            F.array(band(F.col("lo"), middle), band(middle + 1, F.col("hi"))))
        came_to = reached.where(down).select("run_id", "marketplace", "category", F.inline(below)).unionByName(
            seed_bands(seeds, profile.max_price)).withColumn("page", F.lit(1))
        last = F.least(F.col("page_count"), page_cap_of(F.col("marketplace"))).cast("int")
        settled = reached.where((~down | open_) & (last > 1)).select(
            "run_id", "marketplace", "category", "lo", "hi", F.explode(F.sequence(F.lit(2), last)).alias("page"))
        due += [came_to, settled]
    wanted = reduce(DataFrame.unionByName, due).withColumn("hi_key", _hi_key())
    return wanted.join(pages, [*BAND_KEYS, "page"], "left_anti").select(
        "run_id", "marketplace", "category", "lo", "hi", "page",
        listing_url(F.col("marketplace"), F.col("category"), F.col("lo"), F.col("hi"), F.col("page")).alias("url"))
