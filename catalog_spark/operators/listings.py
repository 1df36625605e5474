"""Listing pages of the discovery stage: band decoding, reported counts and listed URLs.

pasarnusa listings are HTML pages whose state lists the shown products; belanjaku
listings are JSON search responses.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_spark.functions.columns import (
    _INT_TEXT, empty_to_null, json_truncated, path_after, present, price_text, query_param,
)
from catalog_spark.operators import html as html_readers
from catalog_spark.operators.pagestate import entity, first_key, state_map
from catalog_spark.profiles import (
    BELANJAKU, BELANJAKU_EMPTY_STATUS, BELANJAKU_PRODUCT_URL, PASARNUSA,
    PASARNUSA_LISTING_COUNT_CLASS, PASARNUSA_SEARCH_KEY,
)
from catalog_spark.schemas import LISTING_DOC

# The HTML readers run on executors; ship their code with the task.
cloudpickle.register_pickle_by_value(sys.modules[html_readers.__name__])

_LISTING_WITH_BAD = LISTING_DOC + ", _bad string"


def _int_or_zero(raw: Column) -> Column:
    return F.when(raw == "", F.lit(0).cast("bigint")).when(raw.rlike(_INT_TEXT), raw.try_cast("bigint"))


def band_of_url(marketplace: Column | str = "marketplace", url: Column | str = "url") -> list[Column]:
    """``category, lo, hi, page`` decoded from a listing request URL.

    pasarnusa: category is the path after ``/p/`` up to ``?``; ``pmin``, ``pmax`` and
    ``page`` are query parameters. belanjaku: category is the percent-decoded ``category``
    parameter; ``minPrice``, ``maxPrice`` and ``page``. A missing or blank lower bound or
    page is 0. A blank or missing upper bound is NULL (open); an upper bound of 0 is NULL
    when the lower bound is positive. Non-integers are NULL.
    """
    mp = F.col(marketplace) if isinstance(marketplace, str) else marketplace
    u = F.col(url) if isinstance(url, str) else url
    pn = mp == PASARNUSA.marketplace
    category = F.when(pn, path_after(u, "/p/")).otherwise(
        empty_to_null(F.call_function("try_url_decode", query_param(u, "category"))))
    lo = _int_or_zero(F.when(pn, query_param(u, "pmin")).otherwise(query_param(u, "minPrice")))
    hi_raw = F.when(pn, query_param(u, "pmax")).otherwise(query_param(u, "maxPrice"))
    hi_val = F.when(hi_raw.rlike(_INT_TEXT), hi_raw.try_cast("bigint"))
    hi = F.when((hi_val == 0) & (lo > 0), F.lit(None).cast("bigint")).otherwise(hi_val)
    page = _int_or_zero(query_param(u, "page")).try_cast("int")
    return [category.alias("category"), lo.alias("lo"), hi.alias("hi"), page.alias("page")]


def discovery_captures(captures: DataFrame, statuses: tuple[int, ...] | None = None) -> DataFrame:
    df = captures.where(F.col("stage") == "discovery")
    if statuses is not None:
        df = df.where(F.col("status").isin(list(statuses)))
    return df


def decode_listing_requests(captures: DataFrame) -> DataFrame:
    """``(page_key, marketplace, category, lo, hi, page)`` of every discovery capture."""
    return (
        discovery_captures(captures)
        .select("page_key", "marketplace", *band_of_url())
        .dropDuplicates(["page_key"])
    )


def pasarnusa_counts(pages: DataFrame) -> DataFrame:
    """``(page_key, n)`` read from the HTML of pasarnusa listing pages.

    This is the one place where listing HTML is parsed in Python; the parse stops when the
    count element closes, before the large state script at the end of the page.
    """
    cls = PASARNUSA_LISTING_COUNT_CLASS

    def run(batches):
        return html_readers.count_batches(batches, cls)

    # A page whose text never contains the class name has no such element, so its body is
    # not shipped: the reader counts a masked (NULL) body as 0.
    masked = F.when(F.col("body").contains(cls), F.col("body"))
    return pages.select("page_key", masked.alias("body")).mapInPandas(run, "page_key bigint, n bigint")


def listing_doc(body: Column | str = "body") -> Column:
    """The belanjaku listing as a struct with ``_bad`` set when it is not valid JSON."""
    return F.from_json(body, _LISTING_WITH_BAD, {"columnNameOfCorruptRecord": "_bad"})


def listing_counts(captures: DataFrame, marketplaces: tuple[str, ...] = ("pasarnusa", "belanjaku")) -> DataFrame:
    """Result count ``n`` and ``page_count`` each listing page reports.

    pasarnusa status-200 pages: the count element's last ``strong``; ``page_count`` is
    ``ceil(n / 60)``. belanjaku: ``data.paging.total_item`` and ``total_page``; status 422
    means no products (0 and 0); a body that is not JSON gives no row. Only the listed
    marketplaces are read, so a belanjaku-only plan runs no Python.
    """
    disc = discovery_captures(captures)
    pn = disc.where((F.col("marketplace") == PASARNUSA.marketplace) & (F.col("status") == 200)
                    & F.col("body").isNotNull())
    pn_counts = pasarnusa_counts(pn.select("page_key", "body")).select(
        "page_key", "n", F.ceil(F.col("n") / F.lit(PASARNUSA.page_size)).cast("bigint").alias("page_count"))
    pn_empty = disc.where((F.col("marketplace") == PASARNUSA.marketplace) & (F.col("status") == 200)
                          & F.col("body").isNull()).select(
        "page_key", F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("page_count"))
    bl = disc.where((F.col("marketplace") == BELANJAKU.marketplace)
                    & F.col("status").isin(200, BELANJAKU_EMPTY_STATUS))
    doc = listing_doc()
    readable = F.when(doc.isNotNull() & doc["_bad"].isNull(), doc)
    bl_ok = present(bl.where(F.col("status") == 200), ("page_key",), readable, "d").select(
        "page_key", json_truncated(F.col("d.data.paging.total_item")).alias("n"),
        json_truncated(F.col("d.data.paging.total_page")).alias("page_count"))
    bl_empty = bl.where(F.col("status") == BELANJAKU_EMPTY_STATUS).select(
        "page_key", F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("page_count"))
    bl_counts = bl_ok.unionByName(bl_empty)
    parts = []
    if PASARNUSA.marketplace in marketplaces:
        parts += [pn_counts, pn_empty]
    if BELANJAKU.marketplace in marketplaces:
        parts.append(bl_counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["page_key"])


def search_products(m: Column) -> Column:
    """``products`` ids of the first ``$ROOT_QUERY.searchProduct`` key of a state map."""
    key = first_key(m, PASARNUSA_SEARCH_KEY)
    return entity(m, key)["products"]


def listed_entities(pages: DataFrame, keep: tuple[str, ...] = ("page_key",)) -> DataFrame:
    """One row per listed product of pasarnusa listing pages, in page order.

    Each ``products[].id`` is looked up inside the same row's state map, so no join is
    needed. Returns ``keep`` plus ``pos`` (1-based), ``url``, ``name`` and ``price_text``; ids without
    an entry give NULL ``url``.
    """
    m = state_map("body")
    # No filter on the map: Catalyst would push it below the projection and parse the
    # state twice; a page without state simply explodes to no rows.
    staged = pages.select(*keep, m.alias("m"))
    rows = staged.select(*keep, "m", F.posexplode(search_products(F.col("m"))).alias("p0", "ref"))
    ents = rows.select(*keep, "p0", entity(F.col("m"), F.col("ref.id")).alias("ent"))
    return ents.select(*keep, (F.col("p0") + 1).cast("int").alias("pos"),
                       F.col("ent.url").alias("url"), F.col("ent.name").alias("name"), F.col("ent.price").alias("price_text"))


def listed_count_from_state(body: Column | str = "body") -> Column:
    """Number of products the page's state lists; 0 when the state cannot be read."""
    return F.coalesce(F.size(search_products(state_map(body))), F.lit(0))


def listing_urls_from_state(captures: DataFrame) -> DataFrame:
    """``(page_key, pos, url)`` of products shown on pasarnusa listing pages."""
    pages = discovery_captures(captures, (200,)).where(F.col("marketplace") == PASARNUSA.marketplace)
    return (
        listed_entities(pages.select("page_key", "body"))
        .where(F.col("url").isNotNull())
        .select("page_key", "pos", "url")
        .dropDuplicates(["page_key", "pos"])
    )


def summary_url(formatted_id: Column, item_sku: Column) -> Column:
    return F.concat(F.lit(BELANJAKU_PRODUCT_URL + "/"), formatted_id,
                    F.lit("/_summary?defaultItemSku="), item_sku)


def listed_json_products(pages: DataFrame, keep: tuple[str, ...] = ("page_key",)) -> DataFrame:
    """One row per ``data.products[]`` element of belanjaku listings that are valid JSON:
    ``keep`` plus ``pos``, ``url``, ``formatted_id``, ``name`` and ``min_price``."""
    d = listing_doc()
    products = F.when(d["_bad"].isNull(), d["data"]["products"])
    return (
        pages.select(*keep, F.posexplode(products).alias("p0", "p"))
        .select(*keep, (F.col("p0") + 1).cast("int").alias("pos"),
                summary_url(F.col("p.formattedId"), F.col("p.itemSku")).alias("url"),
                F.col("p.formattedId").alias("formatted_id"), F.col("p.name").alias("name"),
                F.col("p.price.minPrice").alias("min_price"))
    )


def listing_urls_from_json(captures: DataFrame) -> DataFrame:
    """``(page_key, pos, url)`` of product summary URLs in belanjaku JSON listings."""
    pages = discovery_captures(captures, (200,)).where(F.col("marketplace") == BELANJAKU.marketplace)
    return (
        listed_json_products(pages.select("page_key", "body"))
        .select("page_key", "pos", "url")
        .dropDuplicates(["page_key", "pos"])
    )


def listed_urls(pages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Listed product URLs of listing pages of both marketplaces: ``keep`` plus
    ``pos`` and ``url`` (``keep`` must include ``marketplace``)."""
    pn = listed_entities(pages.where(F.col("marketplace") == PASARNUSA.marketplace).select(*keep, "body"),
                         keep).where(F.col("url").isNotNull()).select(*keep, "pos", "url")
    bl = listed_json_products(pages.where(F.col("marketplace") == BELANJAKU.marketplace).select(*keep, "body"),
                              keep).select(*keep, "pos", "url")
    return pn.unionByName(bl)


def listed_count_json(body: Column | str = "body") -> Column:
    d = listing_doc(body)
    return F.when(d.isNotNull() & d["_bad"].isNull(), F.coalesce(F.size(d["data"]["products"]), F.lit(0))).otherwise(F.lit(0))


def listing_items(captures: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Priced listed items ``(marketplace, category, item_id, price)`` of every status-200
    discovery capture: pasarnusa state entries by ``url`` with their ``Rp`` price text,
    belanjaku products by ``formattedId`` with ``price.minPrice``. ``extra`` capture
    columns, such as ``run_id``, are kept."""
    pages = discovery_captures(captures, (200,)).select("page_key", *extra, "marketplace", "url", "body")
    pages = pages.select("page_key", *extra, "marketplace", "body", band_of_url()[0])
    keep = (*extra, "marketplace", "category")
    pn = (
        listed_entities(pages.where(F.col("marketplace") == PASARNUSA.marketplace), keep)
        .select(*keep, F.col("url").alias("item_id"), price_text("price_text").alias("price"))
    )
    bl = (
        listed_json_products(pages.where(F.col("marketplace") == BELANJAKU.marketplace), keep)
        .select(*keep, F.col("formatted_id").alias("item_id"), json_truncated("min_price").alias("price"))
    )
    return pn.unionByName(bl).where(F.col("item_id").isNotNull() & F.col("price").isNotNull())


# DuckDB statement of decode_listing_requests over the tables registered as views.
DECODE_LISTING_REQUESTS_SQL = r"""
WITH c AS (SELECT DISTINCT page_key, marketplace, url FROM captures WHERE stage = 'discovery'),
r AS (
  SELECT page_key, marketplace,
    CASE WHEN marketplace = 'pasarnusa'
         THEN nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/p/([^?]*)', 1), '')
         ELSE nullif(url_decode(replace(regexp_extract(url, '[?&]category=([^&#]*)', 1), '+', ' ')), '') END AS category,
    regexp_extract(url, CASE WHEN marketplace = 'pasarnusa' THEN '[?&]pmin=([^&#]*)' ELSE '[?&]minPrice=([^&#]*)' END, 1) AS lo_r,
    regexp_extract(url, CASE WHEN marketplace = 'pasarnusa' THEN '[?&]pmax=([^&#]*)' ELSE '[?&]maxPrice=([^&#]*)' END, 1) AS hi_r,
    regexp_extract(url, '[?&]page=([^&#]*)', 1) AS page_r
  FROM c),
n AS (
  SELECT page_key, marketplace, category,
    CASE WHEN lo_r = '' THEN 0 WHEN regexp_full_match(lo_r, '-?[0-9]+') THEN TRY_CAST(lo_r AS BIGINT) END AS lo,
    CASE WHEN regexp_full_match(hi_r, '-?[0-9]+') THEN TRY_CAST(hi_r AS BIGINT) END AS hi_v,
    CASE WHEN page_r = '' THEN 0 WHEN regexp_full_match(page_r, '-?[0-9]+') THEN TRY_CAST(page_r AS INTEGER) END AS page
  FROM r)
SELECT page_key, marketplace, category, lo,
  CASE WHEN hi_v = 0 AND lo > 0 THEN NULL ELSE hi_v END AS hi, page
FROM n
"""
