"""Product lookups of the pasarnusa layout endpoint: keys, batched requests, responses.

The endpoint answers up to three lookups per POST. A lookup is keyed by the shop and
product path segments of the product URL; a response body is a JSON array of layout
documents in request order, or one bare document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_spark.functions.columns import strip_ws
from catalog_spark.functions.ordering import index_within
from catalog_spark.profiles import PASARNUSA

BATCH_SIZE = 3
OPERATION = "PDPGetLayoutQuery"
# Selection of the fields the product rows read; nothing else is requested.
LAYOUT_QUERY = (
    "query PDPGetLayoutQuery($shopDomain: String, $productKey: String, $layoutID: String, "
    "$apiVersion: Float, $userLocation: pdpUserLocation) { pdpGetLayout(shopDomain: $shopDomain, "
    "productKey: $productKey, layoutID: $layoutID, apiVersion: $apiVersion, "
    "userLocation: $userLocation) { basicInfo { shopName url weight weightUnit "
    "category { breadcrumbURL detail { name } } txStats { countSold } "
    "stats { countView countReview rating } } components { name data { "
    "... on pdpDataProductContent { name price { value slashPriceFmt } stock { value } } "
    "... on pdpDataProductDetail { content { title subtitle } } "
    "... on pdpDataProductMedia { media { type urlOriginal } } "
    "... on pdpDataProductVariant { variants { name option { productVariantOptionID value } } "
    "children { productName price slashPriceFmt optionID productURL picture { urlOriginal } "
    "stock { stock } } } } } } }"
)

_HOST_PREFIX = PASARNUSA.host.replace(".", r"\.") + "/"


def shop_and_product(url: Column | str) -> tuple[Column, Column]:
    """First path segment, and the second cut at ``?``, of a pasarnusa URL.

    A ``#fragment`` stays in the product key. Another host, or fewer than two non-empty
    segments, gives NULL for both.
    """
    u = F.col(url) if isinstance(url, str) else url
    pattern = "^" + _HOST_PREFIX + r"([^/]+)/([^/?]+)"
    ok = u.rlike(pattern)
    shop = F.when(ok, F.regexp_extract(u, pattern, 1))
    product = F.when(ok, F.regexp_extract(u, pattern, 2))
    return shop, product


def product_keys(requests: DataFrame) -> DataFrame:
    """Add ``shop_domain`` and ``product_key`` to rows with a ``url``."""
    shop, product = shop_and_product("url")
    return requests.withColumn("shop_domain", shop).withColumn("product_key", product)


def lookup_variables(shop: Column, product: Column) -> Column:
    """One lookup: the key pair merged over the endpoint's default variables."""
    return F.struct(
        F.lit(OPERATION).alias("operationName"),
        F.struct(
            shop.alias("shopDomain"), product.alias("productKey"), F.lit("").alias("layoutID"),
            F.lit(1).alias("apiVersion"),
            F.struct(F.lit("176").alias("cityID"), F.lit("0").alias("addressID")).alias("userLocation"),
        ).alias("variables"),
        F.lit(LAYOUT_QUERY).alias("query"),
    )


def request_body(keys: Column) -> Column:
    """The JSON body that asks for an array of lookups with ``shop_domain`` and ``product_key``."""
    return F.to_json(F.transform(keys, lambda k: lookup_variables(k["shop_domain"], k["product_key"])))


def batch_lookups(keys: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Pack lookups, in ``seq`` order per run, into request bodies of ``size`` lookups.

    Input rows carry ``run_id, seq, shop_domain, product_key``. Returns ``(run_id,
    batch_id, n, first_seq, body)``; ``batch_id`` is 1-based and the last batch may be
    short. Positions come from :func:`index_within`, so a run with most of the entries
    is still numbered by many tasks.
    """
    indexed = index_within(keys.select("run_id", "seq", "shop_domain", "product_key"), "run_id", "seq")
    return (
        indexed.withColumn("batch_id", (F.floor(F.col("idx") / size) + 1).cast("bigint"))
        .groupBy("run_id", "batch_id")
        .agg(F.count(F.lit(1)).cast("int").alias("n"), F.min("seq").alias("first_seq"),
             F.array_sort(F.collect_list(F.struct("seq", "shop_domain", "product_key"))).alias("keys"))
        .select("run_id", "batch_id", "n", "first_seq", request_body(F.col("keys")).alias("body"))
    )


def first_char(text: Column | str) -> Column:
    """First character after leading white space; cheap on very long texts."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(t, r"^\s*(.)", 1)


def batch_elements(body: Column | str, element_type: str = "string") -> Column:
    """Elements of a batched body: a JSON array gives its elements; one JSON object gives a
    one-element array; anything else (including cut-off JSON) is NULL. The JSON parser
    skips edge white space itself, so long bodies are not copied to strip it."""
    t = F.col(body) if isinstance(body, str) else body
    head = first_char(t)
    # The parser stops after the first value; as the only element of a list it must be alone.
    only = F.concat(F.lit("["), t, F.lit("]"))

    def alone(kind: str) -> Column:
        values = F.from_json(only, f"array<{kind}>")
        return F.when(F.size(values) == 1, values[0])

    is_object = alone("map<string,string>").isNotNull()
    lone = F.when(is_object, F.array(strip_ws(t)))
    whole = alone(f"array<{element_type}>")
    if element_type != "string":
        lone = F.when(is_object, F.array(F.from_json(t, element_type)))
        # One element of the wrong shape fails the typed parse of the whole array; then
        # parse element by element, so only that element is lost.
        whole = F.coalesce(whole, F.transform(alone("array<string>"),
                                              lambda e: F.from_json(e, element_type)))
    return F.when(head == "[", whole).when(head == "{", lone)


def product_captures(captures: DataFrame) -> DataFrame:
    return captures.where(
        (F.col("marketplace") == PASARNUSA.marketplace) & (F.col("stage") == "products")
        & (F.col("status") == 200) & F.col("body").isNotNull())


def unbatch_responses(captures: DataFrame) -> DataFrame:
    """``(page_key, pos, doc)``: one row per document of each batched layout response.

    ``doc`` is the element's JSON text. Unreadable bodies give no rows here; see
    :func:`unbatch_rejects`.
    """
    # Objects keep their text, also with repeated members, which a variant can't hold.
    docs = F.zip_with(batch_elements("body"), batch_elements("body", "variant"),
                      lambda text, v: F.when(text.startswith("{"), text).otherwise(F.coalesce(F.to_json(v), text)))
    return (
        product_captures(captures)
        .select("page_key", F.posexplode(docs).alias("p0", "doc"))
        .select("page_key", (F.col("p0") + 1).cast("int").alias("pos"), "doc")
        .dropDuplicates(["page_key", "pos"])
    )


def unbatch_rejects(captures: DataFrame) -> DataFrame:
    """Layout responses whose body is neither a JSON array nor one object."""
    return (
        product_captures(captures)
        .where(batch_elements("body").isNull())
        .select("page_key", F.lit("unreadable_body").alias("reason"))
        .dropDuplicates(["page_key"])
    )


def request_keys(captures: DataFrame, keep: tuple[str, ...] = ("page_key",)) -> DataFrame:
    """``keep`` plus ``pos, shop_domain, product_key`` of each lookup in POST bodies."""
    lookups = F.from_json("request_body", "array<struct<variables:struct<shopDomain:string,productKey:string>>>")
    return (
        captures.select(*keep, F.posexplode(lookups).alias("p0", "l"))
        .select(*keep, (F.col("p0") + 1).cast("int").alias("pos"),
                F.col("l.variables.shopDomain").alias("shop_domain"),
                F.col("l.variables.productKey").alias("product_key"))
    )


# DuckDB statement of product_keys over the tables registered as views.
PRODUCT_KEYS_SQL = r"""
WITH s AS (SELECT seq, regexp_replace(value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS v
           FROM queue_entries WHERE queue = 'pasarnusa_products:start_urls'),
d AS (SELECT seq, CASE WHEN starts_with(v, '{') AND coalesce((CASE WHEN json_valid(v) THEN json_type(v) END) = 'OBJECT', false)
                       THEN json_extract_string(v, '$.url') ELSE nullif(v, '') END AS url FROM s),
k AS (SELECT seq, url, regexp_matches(url, '^https://www\.pasarnusa\.example/[^/]+/[^/?]+') AS ok FROM d
      WHERE url IS NOT NULL)
SELECT seq, url,
  CASE WHEN ok THEN regexp_extract(url, '^https://www\.pasarnusa\.example/([^/]+)/([^/?]+)', 1) END AS shop_domain,
  CASE WHEN ok THEN regexp_extract(url, '^https://www\.pasarnusa\.example/([^/]+)/([^/?]+)', 2) END AS product_key
FROM k
"""
