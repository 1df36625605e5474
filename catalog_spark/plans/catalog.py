"""Whole catalogue runs: from seeded categories to 19-field product rows per run.

pasarnusa: discovery queue, band walk, distinct product URLs, shop and product keys,
batched layout responses matched by lookup position, product rows. belanjaku: discovery
queue, band walk, summary URLs, their captured summaries, one hop of sibling variants,
product rows distinct by URL. Rows keep their ``run_id``; nothing is collected to the
driver, and bodies are parsed where they are stored; only small rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catalog_spark.operators import frontier as FR
from catalog_spark.operators import layout as L
from catalog_spark.operators import lookups as LK
from catalog_spark.operators import reports as R
from catalog_spark.operators import summary as S
from catalog_spark.plans import discovery as D
from catalog_spark.profiles import BELANJAKU, PASARNUSA, PROFILES
from catalog_spark.schemas import PRODUCT_COLUMNS
from catalog_spark.session import materialize
from catalog_spark.sources import feeds as FD
from catalog_spark.sources import queue as Q


def pasarnusa_product_rows(captures: DataFrame) -> DataFrame:
    """Product rows of every status-200 layout response: ``run_id, page_key, pos,
    child_pos`` and the 19 product fields."""
    docs = L.layout_documents(captures)
    return (
        L.layout_product_rows(docs, ("run_id", "page_key", "pos"))
        .dropDuplicates(["page_key", "pos", "child_pos"])
    )


def belanjaku_product_rows(captures: DataFrame) -> DataFrame:
    """Summary product rows distinct by product URL per run (earliest capture wins):
    ``run_id, seq, page_key`` and the 19 product fields."""
    rows = S.summary_product_rows(captures, ("run_id", "seq", "page_key"))
    return _first_per_url(rows)


def _first_per_url(rows: DataFrame) -> DataFrame:
    packed = F.struct("seq", "page_key", *PRODUCT_COLUMNS)
    return (
        rows.where(F.col("url").isNotNull())
        .groupBy("run_id", "url").agg(F.min(packed).alias("r"))
        .select("run_id", "r.seq", "r.page_key", *[F.col(f"r.{c}").alias(c) for c in PRODUCT_COLUMNS])
    )


def union_products(captures: DataFrame) -> DataFrame:
    """Variant, single and summary rows under the 19-field schema; duplicates stay."""
    pn = pasarnusa_product_rows(captures).select(*PRODUCT_COLUMNS)
    bl = (
        S.summary_product_rows(captures, ("page_key",))
        .dropDuplicates(["page_key"])
        .select(*PRODUCT_COLUMNS)
    )
    return pn.unionByName(bl)


def latest_rows(captures: DataFrame, fields: tuple[str, ...] = tuple(PRODUCT_COLUMNS)) -> DataFrame:
    """``marketplace``, ``url`` and ``fields`` of the latest captured row of each product URL."""
    order = ("seq", "page_key", "pos", "child_pos")
    pn = L.layout_product_rows(L.layout_documents(captures), order[:3])
    bl = S.summary_product_rows(captures, order[:2]).withColumns({"pos": F.lit(1), "child_pos": F.lit(1)})
    return (
        pn.unionByName(bl).where(F.col("url").isNotNull())
        .groupBy("marketplace", "url").agg(F.max_by(F.struct(*fields), F.struct(*order)).alias("r"))
        .select("marketplace", "url", *(F.col("r")[f].alias(f) for f in fields if f not in ("marketplace", "url")))
    )


def category_entries(captures: DataFrame, category_pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Discovery queue entries of belanjaku runs from the seed list and the links of category
    pages: ``(seq, queue, run_id, value)``. A run gets those whose listings it has asked for."""
    from catalog_spark.operators.categories import category_keys, category_links
    from catalog_spark.operators.listings import band_of_url, discovery_captures
    from catalog_spark.sources.seeds import load_category_seeds

    urls = category_links(category_pages).select("url").unionByName(load_category_seeds(seeds).select("url"))
    asked = discovery_captures(captures).where(F.col("marketplace") == BELANJAKU.marketplace).select(
        "run_id", band_of_url()[0]).distinct()
    return category_keys(urls.distinct(), BELANJAKU.marketplace).join(asked, "category").select(
        F.monotonically_increasing_id().alias("seq"), F.lit(Q.BELANJAKU_DISCOVERY).alias("queue"), "run_id",
        F.col("url").alias("value"))


def leaf_seed_entries(captures: DataFrame, category_pages: DataFrame) -> DataFrame:
    """Discovery queue entries built from category trees: for each run with pasarnusa
    discovery captures, the leaf slugs of the latest category page fetched before the
    run's first capture, as ``(seq, queue, run_id, value)``."""
    from catalog_spark.operators.categories import category_state, leaf_categories

    pages = category_pages.where((F.col("marketplace") == PASARNUSA.marketplace) & (F.col("status") == 200)
                                 & F.col("html").isNotNull())
    leaves = leaf_categories(category_state(pages.select("page_key", F.col("html").alias("page"))))
    stamped = leaves.join(pages.select("page_key", "fetched_at").dropDuplicates(["page_key"]), "page_key")
    # As-of lookup on one timeline of tree fetches and run starts: each run takes the last
    # tree seen at or before its start. The timeline has one row per category page and per
    # run, so the window's single ordered group stays as small as those two lists.
    trees = stamped.select(F.col("fetched_at").alias("t"), F.lit(0).alias("kind"), "page_key",
                           F.lit(None).cast("string").alias("run_id")).distinct()
    starts = (captures.where((F.col("marketplace") == PASARNUSA.marketplace) & (F.col("stage") == "discovery"))
              .groupBy("run_id").agg(F.min("fetched_at").alias("t"))
              .select("t", F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("page_key"), "run_id"))
    w = Window.orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chosen = (
        trees.unionByName(starts)
        .withColumn("tree", F.last("page_key", ignorenulls=True).over(w))
        .where((F.col("kind") == 1) & F.col("tree").isNotNull())
        .select("run_id", F.col("tree").alias("page_key"))
    )
    return chosen.join(stamped, "page_key").select(
        F.row_number().over(Window.partitionBy("run_id").orderBy("page_key", "ord")).cast("bigint").alias("seq"),
        F.lit(Q.PASARNUSA_DISCOVERY).alias("queue"), "run_id", F.col("category_slug").alias("value"))


def pasarnusa_catalog(captures: DataFrame, entries: DataFrame, category_pages: DataFrame,
                      dry_run: bool = False, seeds: str = "queue") -> DataFrame:
    """Product rows a pasarnusa run produces: ``run_id`` and the 19 fields.

    ``seeds="queue"`` replays the run's captured discovery queue; ``seeds="leaves"`` seeds
    the walk with the leaf categories of the latest category tree captured before the run,
    as the batch job's first stage would; ``seeds="all"`` takes both. On a dry run only the last two categories count.
    Discovered URLs become lookup keys; a layout document belongs to the lookup at the
    same position of its request body, and the latest one of a key in the run that gives rows counts.
    """
    if seeds != "queue":
        kept = entries if seeds == "all" else entries.where(F.col("queue") != Q.PASARNUSA_DISCOVERY)
        entries = kept.select("seq", "queue", "run_id", "value").unionByName(leaf_seed_entries(captures, category_pages))
    if dry_run:
        cats = Q.discovery_categories(entries, Q.PASARNUSA_DISCOVERY, ("category_slug",))
        keep = R.last_entries(cats, "run_id", "seq", 2).select("run_id", "seq")
        entries = entries.where(F.col("queue") == Q.PASARNUSA_DISCOVERY).join(keep, ["run_id", "seq"], "left_semi").unionByName(
            entries.where(F.col("queue") != Q.PASARNUSA_DISCOVERY))
    urls = D.discovery(captures, entries, PASARNUSA)
    wanted = LK.product_keys(urls).where(F.col("shop_domain").isNotNull()).select(
        "run_id", "shop_domain", "product_key").distinct()
    posts = captures.where((F.col("marketplace") == PASARNUSA.marketplace) & (F.col("stage") == "products")
                           & (F.col("status") == 200))
    rows = materialize(pasarnusa_product_rows(captures).drop("run_id"))
    keyed = LK.request_keys(posts, ("page_key", "run_id", "seq"))
    latest = (
        keyed.join(rows.select("page_key", "pos"), ["page_key", "pos"], "left_semi")
        .join(wanted, ["run_id", "shop_domain", "product_key"], "left_semi")
        .groupBy("run_id", "shop_domain", "product_key")
        .agg(F.max(F.struct("seq", "page_key", "pos")).alias("l"))
        .select("run_id", F.col("l.page_key").alias("page_key"), F.col("l.pos").alias("pos"))
    )
    return latest.join(rows, ["page_key", "pos"]).select("run_id", *PRODUCT_COLUMNS)


def belanjaku_catalog(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Product rows a belanjaku run produces, distinct by product URL: ``run_id`` and the
    19 fields.

    Discovered summary URLs are paired with their latest capture in the run that gives a row, so a
    failed or broken refetch loses nothing; first-hop summaries add requests for unselected siblings,
    which are paired the same way.
    """
    urls = D.discovery(captures, entries, BELANJAKU).select("run_id", "url", F.col("seq").alias("qseq"))
    gets = captures.where((F.col("marketplace") == BELANJAKU.marketplace) & (F.col("stage") == "products")
                          & (F.col("status") == 200))
    rows = materialize(S.summary_product_rows(gets, ("page_key", "seq")).where(F.col("url").isNotNull()).dropDuplicates(["page_key"]))
    gets = gets.join(rows.select("page_key"), "page_key", "left_semi")
    first = materialize(
        FR.match_requests(urls.withColumnRenamed("qseq", "seq"), gets).where(F.col("page_key").isNotNull()))
    siblings = (
        S.sibling_variant_requests(gets)
        .join(first.select("run_id", "page_key"), "page_key")
        .select("run_id", "url", F.lit(None).cast("bigint").alias("seq"))
    )
    second = FR.match_requests(siblings, gets).where(F.col("page_key").isNotNull())
    pages = first.select("run_id", "page_key").unionByName(second.select("run_id", "page_key")).distinct()
    picked = pages.join(rows, "page_key")
    return _first_per_url(picked).select("run_id", *PRODUCT_COLUMNS)


def publish_run(products: DataFrame, feed_root: str, table_path: str, stamp: str, shards: int | None = None) -> list[str]:
    """Write a run's product rows as one feed per marketplace and append them to the
    product table; a rerun of the stamp replaces only its partitions."""
    markets = [m for m in PROFILES if not products.where(F.col("marketplace") == m).isEmpty()]
    paths = FD.export_product_feeds(products, feed_root, stamp, shards, markets)
    FD.append_run(products, table_path, stamp)
    return paths
