"""belanjaku product summary documents: product fields, selected options, siblings.

A summary shows one selected variant and lists its siblings as unselected options.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_spark.functions.columns import json_double, json_truncated, present
from catalog_spark.profiles import BELANJAKU, BELANJAKU_PRODUCT_URL
from catalog_spark.schemas import OPTIONS, SUMMARY_DOC

NO_BRAND = "no brand"
MERCHANT_PREFIX = "/merchant/"
FIRST_HOP_MARK = "defaultItemSku="


def summary_captures(captures: DataFrame) -> DataFrame:
    return captures.where(
        (F.col("marketplace") == BELANJAKU.marketplace) & (F.col("stage") == "products")
        & (F.col("status") == 200) & F.col("body").isNotNull())


def summary_documents(captures: DataFrame, keep: tuple[str, ...] = ("page_key",)) -> DataFrame:
    """``keep`` plus ``d``, the ``data`` object of each status-200 summary capture whose body
    is JSON with such an object."""
    doc = F.from_json("body", SUMMARY_DOC)
    return present(summary_captures(captures), (*keep, "url"), doc["data"], "d")


def _stat(m: Column, key: str) -> Column:
    return F.when(F.map_contains_key(m, key), json_truncated(m[key])).otherwise(F.lit(0).cast("bigint"))


def selected_options_of(options: Column) -> Column:
    """Attributes of every selected option, in document order, as ``{key, value}``."""
    chosen = F.filter(options, lambda o: F.coalesce(o["selected"], F.lit(False)))
    attrs = F.transform(chosen, lambda o: F.transform(
        F.coalesce(o["attributes"], F.array().cast("array<struct<name:string,value:string>>")),
        lambda a: F.struct(a["name"].alias("key"), a["value"].alias("value"))))
    return F.coalesce(F.flatten(attrs), F.array().cast(OPTIONS))


def summary_fields(d: Column) -> list[Column]:
    """Product fields of one summary ``data`` object."""
    brand = d["brand"]["name"]
    merchant_url = d["merchant"]["url"]
    return [
        d["name"].alias("name"),
        d["url"].alias("url"),
        F.when(brand != NO_BRAND, brand).alias("brand"),
        json_truncated(d["price"]["offered"]).alias("price"),
        json_truncated(d["price"]["listed"]).alias("strike_price"),
        json_truncated(d["stock"]).alias("stock"),
        d["weight"].alias("weight"),
        d["merchant"]["name"].alias("shop_name"),
        F.replace(merchant_url, F.lit(MERCHANT_PREFIX), F.lit("")).alias("shop_domain"),
        F.try_element_at(d["categories"], F.lit(-1))["url"].alias("category_breadcrumb"),
        F.transform(d["categories"], lambda c: c["name"]).alias("categories"),
        F.transform(d["images"], lambda i: i["full"]).alias("image_urls"),
        json_double(d["review"]["rating"]).alias("rating"),
        _stat(d["review"], "count").alias("review_count"),
        _stat(d["statistics"], "seen").alias("view_count"),
        _stat(d["statistics"], "sold").alias("sale_count"),
    ]


def summary_rows(captures: DataFrame) -> DataFrame:
    """One row of product fields per summary capture (``page_key``)."""
    return (
        summary_documents(captures)
        .select("page_key", *summary_fields(F.col("d")))
        .dropDuplicates(["page_key"])
    )


def selected_options(captures: DataFrame) -> DataFrame:
    """``(page_key, options)`` of the selected variant of each summary."""
    return (
        summary_documents(captures)
        .select("page_key", selected_options_of(F.col("d.options")).alias("options"))
        .dropDuplicates(["page_key"])
    )


def sibling_variant_requests(captures: DataFrame) -> DataFrame:
    """``(page_key, pos, url)``: a summary request per unselected option of first-hop
    summaries. Captures of sibling URLs carry no ``defaultItemSku`` and give no requests,
    so expansion stops after one hop."""
    docs = summary_documents(captures).where(F.col("url").contains(FIRST_HOP_MARK))
    return (
        docs.select("page_key", F.posexplode("d.options").alias("p0", "o"))
        .where(F.col("o.selected") == F.lit(False))
        .select("page_key", (F.col("p0") + 1).cast("int").alias("pos"),
                F.concat(F.lit(BELANJAKU_PRODUCT_URL + "/"), F.col("o.id"), F.lit("/_summary")).alias("url"))
        .dropDuplicates(["page_key", "pos"])
    )


def summary_product_rows(captures: DataFrame, keep: tuple[str, ...] = ("page_key",)) -> DataFrame:
    """19-field product rows of summary captures, with ``keep``; description is never set."""
    fields = (
        summary_documents(captures, keep)
        .select(*keep, *summary_fields(F.col("d")),
                selected_options_of(F.col("d.options")).alias("options"))
    )
    return fields.select(
        *keep, "name", F.lit(None).cast("string").alias("description"), "options", "url",
        F.lit(BELANJAKU.marketplace).alias("marketplace"), "category_breadcrumb", "price",
        "strike_price", "weight", "brand", "stock", "shop_name", "shop_domain", "image_urls",
        "rating", "review_count", "view_count", "sale_count", "categories",
    )


def summary_products(captures: DataFrame) -> DataFrame:
    """One row of product fields per summary capture: see :func:`summary_rows`."""
    return summary_rows(captures)
