"""Catalogue jobs over a folder of captured tables.

Each job takes a SparkSession and the folder holding the ``captures``,
``queue_entries``, ``category_pages``, ``category_seeds`` and ``feed_lines`` Parquet
tables, and returns a lazy DataFrame. Jobs that store tables write them under the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_spark.functions.columns import last_segment
from catalog_spark.operators import bands as B
from catalog_spark.operators import categories as C
from catalog_spark.operators import frontier as FR
from catalog_spark.operators import layout as L
from catalog_spark.operators import listings as LS
from catalog_spark.operators import lookups as LK
from catalog_spark.operators import market as M
from catalog_spark.operators import pagestate as PS
from catalog_spark.operators import reports as R
from catalog_spark.operators import summary as S
from catalog_spark.plans import discovery as D
from catalog_spark.plans import catalog as CAT
from catalog_spark.plans import crawls as CR
from catalog_spark.plans import fetches as FT
from catalog_spark.plans import handoff as HO
from catalog_spark.plans import product_table as PT
from catalog_spark.profiles import BELANJAKU, PASARNUSA, PROFILES
from catalog_spark.session import lasting_dir, materialize, new_output_dir
from catalog_spark.sources import feeds as FD
from catalog_spark.sources import queue as Q
from catalog_spark.sources import seeds as SD
from catalog_spark.sources import stage as ST
from catalog_spark.sources import tables as T


def _handed_on(spark: SparkSession, folder: str, result: DataFrame, stage_rows) -> DataFrame:
    """Store what the next crawl stage reads, replacing only the runs at hand, and return the result."""
    result = materialize(result)
    ST.write_stage(stage_rows(result), lasting_dir(spark, folder, "stage-inputs"))
    return result


# Queue entries -------------------------------------------------------------------------

def decode_queue_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Decode bare-string and JSON-object queue entries into the value each stage reads."""
    return Q.decode_queue_entries(T.queue_entries(spark, folder))


def write_stage_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store decoded entries as stage tables partitioned by stage and run, then read back."""
    rows = ST.stage_rows(Q.decode_queue_entries(T.queue_entries(spark, folder)))
    path = new_output_dir(spark, "stage")
    ST.write_stage(rows, path)
    return ST.read_stage(spark, path)


def dedupe_product_urls(spark: SparkSession, folder: str) -> DataFrame:
    """First entry of each exact product URL per products queue and run."""
    req = Q.product_requests(T.queue_entries(spark, folder))
    return Q.dedupe_first(req, ["queue", "run_id", "url"]).select("queue", "run_id", "url", "seq")


def dry_run_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The last two pasarnusa discovery categories of each run."""
    cats = Q.discovery_categories(T.queue_entries(spark, folder), Q.PASARNUSA_DISCOVERY, ("category_slug",))
    return R.last_entries(cats, "run_id", "seq", 2).select(
        "run_id", "seq", F.col("value").alias("category_slug"))


def seed_listing_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The two first-page listing requests (bounded and open band) per discovery entry."""
    entries = T.queue_entries(spark, folder)
    pn = Q.discovery_categories(entries, Q.PASARNUSA_DISCOVERY, ("category_slug", "url")).select(
        "seq", "run_id", F.lit(PASARNUSA.marketplace).alias("marketplace"), F.col("value").alias("category"))
    bl = Q.discovery_categories(entries, Q.BELANJAKU_DISCOVERY, ("category_slug", "url")).select(
        "seq", "run_id", F.lit(BELANJAKU.marketplace).alias("marketplace"),
        last_segment("value").alias("category"))
    seeded = B.seed_bands(pn.unionByName(bl))
    return seeded.select(
        "seq", "run_id", "marketplace", "lo", "hi",
        B.listing_url(F.col("marketplace"), F.col("category"), F.col("lo"), F.col("hi"), F.lit(1)).alias("url"))


def product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Shop and product keys of queued pasarnusa product URLs."""
    req = Q.product_requests(T.queue_entries(spark, folder), Q.PASARNUSA_PRODUCTS)
    return LK.product_keys(req).select("seq", "url", "shop_domain", "product_key")


def shop_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct queued pasarnusa products per run and shop, to see how one shop dominates a crawl."""
    req = Q.product_requests(T.queue_entries(spark, folder), Q.PASARNUSA_PRODUCTS)
    return R.shop_product_counts(LK.product_keys(req))


def top_shops_by_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten shops with the most distinct queued products over all runs; ties by name."""
    req = Q.product_requests(T.queue_entries(spark, folder), Q.PASARNUSA_PRODUCTS)
    return R.top_shops_by_products(LK.product_keys(req))


def batch_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Pack queued pasarnusa lookups three at a time per run, in queue order."""
    req = Q.product_requests(T.queue_entries(spark, folder), Q.PASARNUSA_PRODUCTS)
    keys = LK.product_keys(req).where(F.col("shop_domain").isNotNull())
    return LK.batch_lookups(keys)


def unseen_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Queued belanjaku product requests that no capture of any run has issued, by canonical URL: the new work."""
    req = Q.product_requests(T.queue_entries(spark, folder), Q.BELANJAKU_PRODUCTS)
    return FR.unseen_requests(req, T.captures(spark, folder))


def match_product_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each belanjaku product request paired with its latest capture in the same run; NULLs mark work still to fetch."""
    req = Q.product_requests(T.queue_entries(spark, folder), Q.BELANJAKU_PRODUCTS)
    return FR.match_requests(req, T.captures(spark, folder))


# Captures: outcomes and frontier --------------------------------------------------------

def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture labelled ok, empty (belanjaku 422) or error. Errors are also stored as rejects."""
    captures = T.captures(spark, folder)
    FR.error_rejects(captures).write.mode("overwrite").parquet(lasting_dir(spark, folder, "capture-rejects"))
    return FR.classify_responses(captures)


def capture_outcome_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, marketplace and stage: captures by outcome, distinct requests, and requests still failing."""
    return FR.capture_outcome_report(T.captures(spark, folder))


def retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose latest capture in the run failed, with their attempt count, to fetch again."""
    return FR.retry_queue(T.captures(spark, folder))


def latest_capture_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """The latest capture of every distinct request, with how many captures it had."""
    return FR.latest_capture_per_request(T.captures(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct captures per run, marketplace and stage: the job's progress figures."""
    return FR.stage_counts(T.captures(spark, folder))


# Categories -------------------------------------------------------------------------------

def _pasarnusa_category_state(spark: SparkSession, folder: str) -> DataFrame:
    pages = T.category_pages(spark, folder).where(
        (F.col("marketplace") == PASARNUSA.marketplace) & (F.col("status") == 200) & F.col("html").isNotNull())
    return C.category_state(pages.select("page_key", F.col("html").alias("page")))


def pasarnusa_category_leaves(spark: SparkSession, folder: str, run_id: str = "next") -> DataFrame:
    """Leaf category slugs of each captured pasarnusa category tree, in depth-first order. They are stored
    as the discovery input of the run ``run_id``."""
    return _handed_on(spark, folder, C.leaf_categories(_pasarnusa_category_state(spark, folder)), lambda df: HO.leaves_to_discovery(df, run_id))


def category_tree_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Shared nodes, dangling ids, cycles and empty child lists of each captured category tree."""
    return C.tree_anomalies(_pasarnusa_category_state(spark, folder))


def belanjaku_category_links(spark: SparkSession, folder: str, run_id: str = "next") -> DataFrame:
    """Level-4 category links of belanjaku category pages, as absolute URLs. They are stored as the
    discovery input of the run ``run_id``."""
    return _handed_on(spark, folder, C.category_links(T.category_pages(spark, folder)), lambda df: HO.links_to_discovery(df, run_id))


def load_category_seeds(spark: SparkSession, folder: str, run_id: str = "seeds") -> DataFrame:
    """Cleaned belanjaku seed URLs with the category code the listing search takes. They are stored
    as the discovery input of the run ``run_id``."""
    return _handed_on(spark, folder, SD.load_category_seeds(T.category_seeds(spark, folder)),
                      lambda df: HO.links_to_discovery(df, run_id))


def unvisited_leaf_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, leaves of the current category tree that discovery never requested."""
    return R.unvisited_leaf_categories(T.category_pages(spark, folder), T.captures(spark, folder))


def extract_page_state(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level members of the state embedded in pasarnusa pages, in document order."""
    pages = PS.pasarnusa_state_pages(T.captures(spark, folder), T.category_pages(spark, folder))
    return PS.extract_page_state(pages)


# Listings and bands -------------------------------------------------------------------------

def decode_listing_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Category, price band and page recovered from every captured listing request URL."""
    return LS.decode_listing_requests(T.captures(spark, folder))


def listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Result count and page count that each captured listing page reports."""
    return LS.listing_counts(T.captures(spark, folder))


def listing_urls_from_state(spark: SparkSession, folder: str) -> DataFrame:
    """Product URLs each captured pasarnusa listing page shows, in page order."""
    return LS.listing_urls_from_state(T.captures(spark, folder))


def listing_urls_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """Product summary URLs of each captured belanjaku listing, in page order."""
    return LS.listing_urls_from_json(T.captures(spark, folder))


def _first_pages_all(spark: SparkSession, folder: str) -> DataFrame:
    caps = T.captures(spark, folder)
    parts = []
    for profile in (PASARNUSA, BELANJAKU):
        pages = D.latest_pages(caps, profile)
        parts.append(D.first_page_counts(caps, pages, profile))
    return parts[0].unionByName(parts[1])


def split_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """One halving step from observed page-1 counts: split, accept or overflow per band."""
    return B.split_price_bands(_first_pages_all(spark, folder))


def paginate_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing page URL that accepted and overflowing bands need, from their page-1 counts."""
    firsts = _first_pages_all(spark, folder).withColumn(
        "action", B.split_action(F.col("marketplace"), F.col("lo"), F.col("hi"), F.col("n")))
    return D.band_pages(firsts).select("run_id", "marketplace", "category", "lo", "hi", "page", "url")


def missing_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pages that accepted bands need but that the run never captured successfully."""
    caps = T.captures(spark, folder)
    expected = paginate_bands(spark, folder)
    present = caps.where((F.col("stage") == "discovery") & (F.col("status") == 200)).select("run_id", "url")
    return expected.join(present, ["run_id", "url"], "left_anti").select("run_id", "marketplace", "url", "page")


def plan_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The bands repeated halving of [0, 10000000] settles on, computed from listed prices alone."""
    return B.plan_price_bands(LS.listing_items(T.captures(spark, folder)))


def extend_open_band(spark: SparkSession, folder: str) -> DataFrame:
    """Bands covering items priced at or above 10000000 by doubling the open band's lower bound."""
    return B.extend_open_band(LS.listing_items(T.captures(spark, folder)))


def approx_listing_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Item count and estimated median and 90th-percentile listed price per category, to choose band limits."""
    return R.approx_listing_price_quantiles(LS.listing_items(T.captures(spark, folder)))


def approx_distinct_urls_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct listed product URLs per run and category, for cheap monitoring."""
    return R.approx_distinct_urls_per_category(T.captures(spark, folder))


def category_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listed products and listing pages per run, marketplace and category."""
    return R.category_product_counts(T.captures(spark, folder))


def duplicate_discoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Product URLs that one run's latest listing pages show more than once."""
    return R.duplicate_discoveries(T.captures(spark, folder))


def listing_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pages whose listed products differ from what the reported count implies."""
    return R.listing_count_mismatch(T.captures(spark, folder))


def pasarnusa_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct product URL a run's pasarnusa band walk collects, with the lowest page seq; also stored as the products input."""
    walked = D.discovery(T.captures(spark, folder), T.queue_entries(spark, folder), PASARNUSA)
    return _handed_on(spark, folder, walked, lambda df: HO.urls_to_products(df, PASARNUSA.marketplace))


def belanjaku_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct product summary URL a run's belanjaku band walk collects, with the lowest page seq; also stored as the products input."""
    walked = D.discovery(T.captures(spark, folder), T.queue_entries(spark, folder), BELANJAKU)
    return _handed_on(spark, folder, walked, lambda df: HO.urls_to_products(df, BELANJAKU.marketplace))


# Product documents ------------------------------------------------------------------------

def unbatch_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One document per lookup of each batched pasarnusa layout response, by position."""
    return LK.unbatch_responses(T.captures(spark, folder))


def _layout_docs(spark: SparkSession, folder: str) -> DataFrame:
    return L.layout_documents(T.captures(spark, folder))


def layout_parent_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Product-level fields that all variants of a pasarnusa layout document share."""
    return L.layout_parent_fields(_layout_docs(spark, folder))


def variant_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per variant child of pasarnusa layouts, with prices, stock, picture and resolved options."""
    return L.variant_rows(_layout_docs(spark, folder))


def single_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pasarnusa layout without a variant component, from its content component."""
    return L.single_product_rows(_layout_docs(spark, folder))


def weight_grams(spark: SparkSession, folder: str) -> DataFrame:
    """Each layout's weight in grams; only the exact kilogram unit scales."""
    return L.weight_grams(_layout_docs(spark, folder))


def parse_price_text(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-rupiah values of the distinct strike-price texts in layout documents."""
    return L.strike_price_texts(_layout_docs(spark, folder))


def summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Product fields of each captured belanjaku summary document."""
    return S.summary_rows(T.captures(spark, folder))


def selected_options(spark: SparkSession, folder: str) -> DataFrame:
    """Option attributes of the selected variant of each belanjaku summary."""
    return S.selected_options(T.captures(spark, folder))


def sibling_variant_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Summary requests for the unselected siblings of first-hop belanjaku summaries, one hop only."""
    return S.sibling_variant_requests(T.captures(spark, folder))


def union_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every captured product row of both marketplaces under the one 19-field schema."""
    return CAT.union_products(T.captures(spark, folder))


def pasarnusa_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    """19-field rows of every captured pasarnusa layout response, one per variant or product."""
    return CAT.pasarnusa_product_rows(T.captures(spark, folder))


def belanjaku_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    """19-field rows of captured belanjaku summaries, distinct by product URL per run."""
    return CAT.belanjaku_product_rows(T.captures(spark, folder))


def pasarnusa_catalog_run(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows of each pasarnusa run: queued and leaf categories, band walk, distinct URLs,
    matched layout lookups. The rows are also written as a feed and to the product table."""
    return _published(spark, CAT.pasarnusa_catalog(
        T.captures(spark, folder), T.queue_entries(spark, folder), T.category_pages(spark, folder), seeds="all"))


def belanjaku_catalog_run(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows of each belanjaku run: queued, seeded and linked categories, band walk, summaries
    and one hop of siblings, distinct by URL. The rows are also written as a feed and to the product table."""
    caps = T.captures(spark, folder)
    entries = T.queue_entries(spark, folder).select("seq", "queue", "run_id", "value").unionByName(
        CAT.category_entries(caps, T.category_pages(spark, folder), T.category_seeds(spark, folder)))
    return _published(spark, CAT.belanjaku_catalog(caps, entries))


def _published(spark: SparkSession, products: DataFrame) -> DataFrame:
    """Store product rows once, and write the feed and the product table from there."""
    products = materialize(products)
    out = new_output_dir(spark, "catalog")
    CAT.publish_run(products, out, f"{out}/products", FD.run_stamp())
    return products


# Feeds ---------------------------------------------------------------------------------------

def load_product_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed 19-field product rows of every feed line that is one JSON object. They are also stored
    as the product table, with the lines that can't be read in a table of rejects beside it."""
    lines = T.feed_lines(spark, folder)
    rows = materialize(FD.parse_feed_lines(lines))
    out = new_output_dir(spark, "feed-load")
    FD.append_products(rows, f"{out}/products")
    FD.feed_rejects(lines).write.parquet(f"{out}/rejects")
    return rows


def feed_reject_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines that cannot be loaded, with the reason, so a load never fails on one line."""
    return FD.feed_rejects(T.feed_lines(spark, folder))


def latest_product_per_url(spark: SparkSession, folder: str, earlier: str | None = None) -> DataFrame:
    """The current catalogue: per marketplace and product URL, the row of the newest feed.

    It is stored as a table of its own and read back; ``earlier`` names the table of a former
    load, whose rows stay unless a newer one replaces them.
    """
    latest = FD.latest_per_url(FD.parse_feed_lines(T.feed_lines(spark, folder)))
    if earlier:
        latest = FD.merge_current(spark.read.parquet(earlier), latest)
    path = new_output_dir(spark, "current-products")
    latest.write.parquet(path)
    return spark.read.parquet(path)


def export_product_feed(spark: SparkSession, folder: str, shards: int | None = None) -> DataFrame:
    """Write loaded rows as sharded JSON-lines feeds, one per marketplace, and read the
    written files back."""
    rows = FD.parse_feed_lines(T.feed_lines(spark, folder))
    root = new_output_dir(spark, "feeds")
    stamp = FD.run_stamp()
    markets = [m for m in PROFILES]
    FD.export_product_feeds(rows, root, stamp, shards, markets)
    other = rows.where(~F.col("marketplace").isin(markets) | F.col("marketplace").isNull())
    FD.write_feed(other, root, "other_products", stamp, shards)
    return FD.read_feed(spark, f"{root}/feeds/*_products/{stamp}")


# Streams ----------------------------------------------------------------------------------

def _stream_run(spark: SparkSession, table_path: str, build, name: str, complete: bool = False,
                max_files: int = 1000) -> DataFrame:
    from catalog_spark.streaming import streams as SS

    SS.use_disk_state(spark)
    out = new_output_dir(spark, name)
    stream = build(SS.read_stream(spark, table_path, max_files))
    return SS.stream_to_table(spark, stream, f"{out}/table", f"{out}/checkpoint", complete)


def stream_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Product-stage captures consumed as a stream into 19-field product rows."""
    from catalog_spark.streaming import streams as SS

    return _stream_run(spark, f"{folder}/captures.parquet", SS.product_rows_stream, "stream-products")


def stream_dedupe_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Product queues read as a stream; each exact URL passes once per queue."""
    from catalog_spark.streaming import streams as SS

    return _stream_run(spark, f"{folder}/queue_entries.parquet", SS.dedupe_urls_stream, "stream-dedupe")


def stream_capture_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of ok, empty and error captures per run, marketplace and stage."""
    from catalog_spark.streaming import streams as SS

    return _stream_run(spark, f"{folder}/captures.parquet", SS.capture_outcomes_stream, "stream-outcomes",
                       complete=True)


def stream_listing_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Listed product URLs from discovery captures, each run's URL emitted once."""
    from catalog_spark.streaming import streams as SS

    return _stream_run(spark, f"{folder}/captures.parquet", SS.listing_urls_stream, "stream-listings")


def stream_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines loaded incrementally into typed product rows; unreadable lines go to a
    quarantine table beside them."""
    from catalog_spark.streaming import streams as SS

    out = new_output_dir(spark, "stream-feeds")
    return SS.feed_load_with_quarantine(spark, f"{folder}/feed_lines.parquet", f"{out}/products",
                                        f"{out}/rejects", f"{out}/checkpoint")


# Rejects and logs ------------------------------------------------------------------------

def page_state_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """pasarnusa pages (listings and category pages) without usable state, with a reason."""
    pages = PS.pasarnusa_state_pages(T.captures(spark, folder), T.category_pages(spark, folder))
    return PS.page_state_rejects(pages)


def unbatch_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Layout responses whose body is neither a JSON array nor one JSON object."""
    return LK.unbatch_rejects(T.captures(spark, folder))


def layout_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Layout documents, or variant children, that cannot become rows for lack of a URL."""
    return L.layout_rejects(_layout_docs(spark, folder))


def capture_error_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Error captures with their status, for the rejects table."""
    return FR.error_rejects(T.captures(spark, folder))


def overflow_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Bands the discovery walks reach whose count exceeds the cap but cannot be halved."""
    caps, entries = T.captures(spark, folder), T.queue_entries(spark, folder)
    return D.overflow_bands(caps, entries, PASARNUSA).unionByName(D.overflow_bands(caps, entries, BELANJAKU))


# Catalogue monitoring ---------------------------------------------------------------------

def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and feed stamp, price and stock with the change since the previous stamp."""
    return R.product_price_history(FD.parse_feed_lines(T.feed_lines(spark, folder)))


def shop_catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per marketplace and shop, the size, price range and stock of its captured catalogue."""
    return R.shop_catalog_summary(CAT.latest_rows(T.captures(spark, folder), ("shop_domain", "price", "stock")))


def band_plan_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, bounded bands where the captured walk and the plan from the run's listed
    prices disagree: pages not captured, or counts the site reported differently."""
    caps, entries = T.captures(spark, folder), T.queue_entries(spark, folder)
    walked = D.walk_bands(caps, entries, PASARNUSA).unionByName(D.walk_bands(caps, entries, BELANJAKU))
    planned = B.plan_price_bands(LS.listing_items(caps, ("run_id",)),
                                 group=("run_id", "marketplace", "category")).drop("overflow")
    return R.band_plan_drift(walked, planned)


def sibling_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, sibling variants the first-hop summaries imply versus those captured."""
    return R.sibling_coverage(T.captures(spark, folder))


def feed_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and product field, how many lines fill it and how many values the load loses."""
    return FD.field_coverage(T.feed_lines(spark, folder))


def category_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Products, shops, median price and sales at every level of the category paths."""
    return M.category_market_report(T.captures(spark, folder))


def match_offers(spark: SparkSession, folder: str) -> DataFrame:
    """For each listed pasarnusa product, the most similarly named belanjaku product and the price gap."""
    return M.match_offers(T.captures(spark, folder))


# Crawl runs -------------------------------------------------------------------------------

def seed_crawl_run(spark: SparkSession, folder: str, run_id: str = "next", stage_root: str | None = None,
                   seeds_csv: str | None = None) -> DataFrame:
    """Fill the discovery queues of a new run from category pages and seeds; ``seeds_csv`` names
    a one-column list with a header line that takes the place of the seed table."""
    seeds = SD.read_seeds(spark, seeds_csv) if seeds_csv else T.category_seeds(spark, folder)
    return CR.seed_crawl_run(T.category_pages(spark, folder), seeds, run_id, stage_root or new_output_dir(spark, "stages"))


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Products that appeared in or vanished from a category between successive complete crawls."""
    return CR.listing_changes(T.captures(spark, folder))


def trace_discovered_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each discovered product with its number of lookups and the step at which it was lost."""
    return CR.trace_discovered_products(T.captures(spark, folder), T.queue_entries(spark, folder))


def resume_discovery(spark: SparkSession, folder: str, requests: str | None = None) -> DataFrame:
    """The listing pages that each run must request next. They are added to the stored listing requests of
    the runs, at ``requests`` if given, and none is added twice."""
    due = materialize(D.next_requests(T.captures(spark, folder), T.queue_entries(spark, folder)))
    stage = F.concat("marketplace", F.lit("_listings"))
    ST.extend_stage(due.select(stage.alias("stage"), "run_id", F.monotonically_increasing_id().alias("seq"), F.col("url").alias("value")),
                    requests or lasting_dir(spark, folder, "listing-requests"))
    return due


def plan_new_fetches(spark: SparkSession, folder: str, issued: str | None = None) -> DataFrame:
    """The product requests that each run is the first to make. The set of requests made so far is kept
    at ``issued``, or in a table that belongs to the folder, for later runs and separate calls."""
    return FT.plan_new_fetches(T.queue_entries(spark, folder), T.captures(spark, folder), issued or lasting_dir(spark, folder, "issued-requests"))


def build_product_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load every run of the folder into the lasting product table and read the table back.

    The table lies at ``table``, or belongs to the folder; ``<table>-loads`` tells how many rows it has of each
    run and marketplace."""
    path = table or lasting_dir(spark, folder, "product-table")
    PT.store_runs(PT.run_products(T.captures(spark, folder)), path)
    products = PT.read_products(spark, path)
    PT.stored_counts(products).write.mode("overwrite").parquet(f"{path}-loads")
    return products


def stream_lookup_batches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """pasarnusa lookups packed into requests of three while queue entries stream in."""
    from catalog_spark.streaming import lookups as SL

    return SL.stream_lookup_batches(spark, f"{folder}/queue_entries.parquet", out or new_output_dir(spark, "stream-lookups"))


def refresh_product_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched products with the price of their newest listing or document."""
    return M.refresh_product_prices(T.captures(spark, folder))


def map_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The belanjaku category that sells the same products as each pasarnusa category."""
    return M.map_categories(T.captures(spark, folder))
