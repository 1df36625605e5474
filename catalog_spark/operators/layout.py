"""pasarnusa layout documents: product-level fields, variant rows and single rows.

A layout has ``basicInfo`` and named ``components``; per name the first component counts,
and only its ``data[0]``. A document with a variant component gives one row per child;
one without gives one row from its content component. Both branches come from one parse
and one explode, choosing the children or a one-element array per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_spark.functions.columns import json_double, json_int, json_truncated, price_text
from catalog_spark.operators.lookups import batch_elements, product_captures
from catalog_spark.profiles import PASARNUSA, PASARNUSA_CATEGORY_PREFIX
from catalog_spark.schemas import LAYOUT_DOC, OPTIONS, PRODUCT_COLUMNS

CONTENT = "product_content"
DETAIL = "product_detail"
MEDIA = "product_media"
VARIANTS = "new_variant_options"
DESCRIPTION_TITLE = "Deskripsi"
KILOGRAM = "KILOGRAM"

_LAYOUT_STRUCT = f"struct<{LAYOUT_DOC.replace('data struct<', 'data:struct<', 1)}>"


def layout_documents(captures: DataFrame, keep: tuple[str, ...] = ("page_key", "run_id", "seq")) -> DataFrame:
    """``keep``, ``pos`` and ``layout`` for every document of status-200 layout responses.

    The body is split and parsed in one ``from_json`` into the layout struct; ``layout``
    is ``data.pdpGetLayout`` and may be NULL.
    """
    docs = batch_elements("body", _LAYOUT_STRUCT)
    return (
        product_captures(captures)
        .select(*keep, F.posexplode(docs).alias("p0", "d"))
        .select(*keep, (F.col("p0") + 1).cast("int").alias("pos"),
                F.col("d.data.pdpGetLayout").alias("layout"))
    )


def component(layout: Column, name: str) -> Column:
    """``data[0]`` of the first component called ``name``, or NULL."""
    comp = F.get(F.filter(layout["components"], lambda c: c["name"] == name), 0)
    return F.get(comp["data"], 0)


def has_component(layout: Column, name: str) -> Column:
    """Whether any component is called ``name``; false when components are missing."""
    return F.coalesce(F.exists(layout["components"], lambda c: c["name"] == name), F.lit(False))


def first_path_segment(url: Column) -> Column:
    return F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/([^/?#]+)", 1), F.lit(""))


def stat(m: Column, key: str, cast) -> Column:
    """0 when the key is absent, NULL when its value is null."""
    return F.when(F.map_contains_key(m, key), cast(m[key])).otherwise(F.lit(0).cast("bigint"))


def parent_fields(layout: Column) -> list[Column]:
    """Fields every variant of a layout shares."""
    b = layout["basicInfo"]
    detail = component(layout, DETAIL)
    media = component(layout, MEDIA)
    desc = F.get(F.filter(detail["content"], lambda e: e["title"] == DESCRIPTION_TITLE), 0)
    prefix = "^" + PASARNUSA_CATEGORY_PREFIX.replace(".", r"\.")
    weight = F.when(b["weight"].isNotNull(),
                    F.concat(b["weight"], F.lit(" "), F.coalesce(b["weightUnit"], F.lit(""))))
    images = F.when(media.isNotNull(), F.transform(
        F.filter(media["media"], lambda m: m["type"] == "image"), lambda m: m["urlOriginal"]))
    return [
        b["shopName"].alias("shop_name"),
        first_path_segment(b["url"]).alias("shop_domain"),
        F.regexp_replace(b["category"]["breadcrumbURL"], prefix, "").alias("category_breadcrumb"),
        F.transform(b["category"]["detail"], lambda d: d["name"]).alias("categories"),
        weight.alias("weight"),
        desc["subtitle"].alias("description"),
        images.alias("image_urls"),
        stat(b["stats"], "rating", json_double).cast("double").alias("rating"),
        stat(b["stats"], "countReview", json_truncated).alias("review_count"),
        stat(b["stats"], "countView", json_truncated).alias("view_count"),
        stat(b["txStats"], "countSold", json_truncated).alias("sale_count"),
    ]


def layout_parent_fields(docs: DataFrame) -> DataFrame:
    """``(page_key, pos, ...)`` product-level fields of documents with a layout."""
    return (
        docs.where(F.col("layout").isNotNull())
        .select("page_key", "pos", *parent_fields(F.col("layout")))
        .dropDuplicates(["page_key", "pos"])
    )


def resolved_options(variants: Column, option_ids: Column) -> Column:
    """Options whose integer id is in the child's id list, as ``{key: axis, value}``, in
    axis order, then option order. Unknown ids are ignored."""
    ids = F.transform(option_ids, lambda x: json_int(x))
    picked = F.transform(
        variants,
        lambda ax: F.transform(
            F.filter(F.coalesce(ax["option"], F.array()), lambda o: F.coalesce(
                F.array_contains(ids, json_int(o["productVariantOptionID"])), F.lit(False))),
            lambda o: F.struct(ax["name"].alias("key"), o["value"].alias("value"))),
    )
    return F.coalesce(F.flatten(picked), F.array().cast(OPTIONS))


def _child_row(child: Column, variants: Column) -> Column:
    return F.struct(
        child["productName"].alias("name"),
        child["productURL"].alias("url"),
        json_truncated(child["price"]).alias("price"),
        price_text(child["slashPriceFmt"]).alias("strike_price"),
        json_truncated(child["stock"]["stock"]).alias("stock"),
        F.when(child["picture"].isNotNull(), F.array(child["picture"]["urlOriginal"])).alias("image_urls"),
        resolved_options(variants, child["optionID"]).alias("options"),
    )


def _single_row(layout: Column, images: Column) -> Column:
    c = component(layout, CONTENT)
    return F.struct(
        c["name"].alias("name"),
        layout["basicInfo"]["url"].alias("url"),
        json_truncated(c["price"]["value"]).alias("price"),
        price_text(c["price"]["slashPriceFmt"]).alias("strike_price"),
        json_truncated(c["stock"]["value"]).alias("stock"),
        images.alias("image_urls"),
        F.array().cast(OPTIONS).alias("options"),
    )


def variant_rows(docs: DataFrame) -> DataFrame:
    """One row per child of the first variant component's ``data[0].children``.

    Returns ``(page_key, pos, child_pos, name, url, price, strike_price, stock,
    image_urls, options)``; children without a URL are rejects, not rows.
    """
    layout = F.col("layout")
    var = component(layout, VARIANTS)
    return (
        docs.where(layout.isNotNull() & has_component(layout, VARIANTS))
        .select("page_key", "pos", var["variants"].alias("variants"),
                F.posexplode(var["children"]).alias("c0", "child"))
        .select("page_key", "pos", (F.col("c0") + 1).cast("int").alias("child_pos"),
                _child_row(F.col("child"), F.col("variants")).alias("r"))
        .where(F.col("r.url").isNotNull())
        .select("page_key", "pos", "child_pos", "r.name", "r.url", "r.price", "r.strike_price",
                "r.stock", "r.image_urls", "r.options")
        .dropDuplicates(["page_key", "pos", "child_pos"])
    )


def single_product_rows(docs: DataFrame) -> DataFrame:
    """One row per document without a variant component, from its content component."""
    layout = F.col("layout")
    return (
        docs.where(layout.isNotNull() & ~has_component(layout, VARIANTS))
        .select("page_key", "pos", _single_row(layout, F.lit(None).cast("array<string>")).alias("r"))
        .where(F.col("r.url").isNotNull())
        .select("page_key", "pos", "r.name", "r.url", "r.price", "r.strike_price", "r.stock", "r.options")
        .dropDuplicates(["page_key", "pos"])
    )


def layout_rejects(docs: DataFrame) -> DataFrame:
    """Documents or children that cannot become rows: ``(page_key, pos, child_pos, reason)``."""
    layout = F.col("layout")
    var = component(layout, VARIANTS)
    no_url = docs.where(layout.isNotNull() & ~has_component(layout, VARIANTS)
                        & layout["basicInfo"]["url"].isNull()).select(
        "page_key", "pos", F.lit(None).cast("int").alias("child_pos"), F.lit("missing_url").alias("reason"))
    child_no_url = (
        docs.where(layout.isNotNull() & has_component(layout, VARIANTS))
        .select("page_key", "pos", F.posexplode(var["children"]).alias("c0", "child"))
        .where(F.col("child.productURL").isNull())
        .select("page_key", "pos", (F.col("c0") + 1).cast("int").alias("child_pos"),
                F.lit("child_missing_url").alias("reason"))
    )
    return no_url.unionByName(child_no_url).dropDuplicates(["page_key", "pos", "child_pos"])


def layout_product_rows(docs: DataFrame, keep: tuple[str, ...] = ("page_key", "pos")) -> DataFrame:
    """19-field product rows of layout documents, with ``keep`` and ``child_pos``.

    Parent fields are projected once per document, then one explode emits the children,
    or the document itself when it has no variant component. A variant row shows its own
    picture; a single row shows the gallery. A variant component without children gives
    no rows. Rows without a URL are left out.
    """
    layout = F.col("layout")
    staged = docs.where(layout.isNotNull()).select(
        *keep, "layout", component(layout, VARIANTS).alias("_var"),
        has_component(layout, VARIANTS).alias("_has_var"))
    parents = _product_parents(staged, keep)
    exploded = parents.select("*", F.posexplode("rows").alias("c0", "r")).drop("rows")
    out = exploded.where(F.col("r.url").isNotNull()).select(
        *keep, (F.col("c0") + 1).cast("int").alias("child_pos"),
        F.col("r.name").alias("name"), F.col("description"), F.col("r.options").alias("options"),
        F.col("r.url").alias("url"), F.lit(PASARNUSA.marketplace).alias("marketplace"),
        "category_breadcrumb", F.col("r.price").alias("price"),
        F.col("r.strike_price").alias("strike_price"), "weight",
        F.lit(None).cast("string").alias("brand"), F.col("r.stock").alias("stock"),
        "shop_name", "shop_domain",
        F.col("r.image_urls").alias("image_urls"),
        "rating", "review_count", "view_count", "sale_count", "categories",
    )
    return out


def _product_parents(staged: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Parent fields plus the rows to explode: the variant children, or the document."""
    layout = F.col("layout")
    fields = staged.select(*keep, "_var", "_has_var", "layout", *parent_fields(layout))
    return fields.select(
        *keep, *[c for c in fields.columns if c not in (*keep, "_var", "_has_var", "layout")],
        F.when(F.col("_has_var"),
               F.transform(F.col("_var.children"), lambda ch: _child_row(ch, F.col("_var.variants"))))
        .otherwise(F.array(_single_row(layout, F.col("image_urls")))).alias("rows"),
    )


def weight_grams(docs: DataFrame) -> DataFrame:
    """``(page_key, pos, weight_value, unit, weight_grams)``: only the exact kilogram unit
    scales by 1000."""
    b = F.col("layout.basicInfo")
    value = json_truncated(b["weight"])
    return (
        docs.where(F.col("layout").isNotNull())
        .select("page_key", "pos", value.alias("weight_value"), b["weightUnit"].alias("unit"))
        .withColumn("weight_grams", F.when(F.col("unit") == KILOGRAM, F.col("weight_value") * 1000)
                    .otherwise(F.col("weight_value")))
        .dropDuplicates(["page_key", "pos"])
    )


def strike_price_texts(docs: DataFrame) -> DataFrame:
    """``(text, value)`` for each distinct non-NULL ``slashPriceFmt`` of content prices and
    variant children."""
    layout = F.col("layout")
    data = F.flatten(F.transform(F.filter(layout["components"], lambda c: c["data"].isNotNull()),
                                 lambda c: c["data"]))
    texts = F.flatten(F.transform(data, lambda d: F.concat(
        F.array(d["price"]["slashPriceFmt"]),
        F.coalesce(F.transform(d["children"], lambda ch: ch["slashPriceFmt"]), F.array().cast("array<string>")))))
    return (
        docs.where(layout.isNotNull())
        .select(F.explode(texts).alias("text"))
        .where(F.col("text").isNotNull())
        .distinct()
        .select("text", price_text("text").alias("value"))
    )


def conform(df: DataFrame) -> DataFrame:
    """Project the 19 product columns in feed order."""
    return df.select(*PRODUCT_COLUMNS)


def select_components(docs: DataFrame) -> DataFrame:
    """Documents with a layout, as ``basic, content, detail, media, variants``: for each
    name the first component so called, and only its ``data[0]``."""
    layout = F.col("layout")
    return docs.where(layout.isNotNull()).select(
        "page_key", "pos", layout["basicInfo"].alias("basic"), component(layout, CONTENT).alias("content"),
        component(layout, DETAIL).alias("detail"), component(layout, MEDIA).alias("media"),
        component(layout, VARIANTS).alias("variants"))


def layout_attributes(docs: DataFrame) -> DataFrame:
    """Fields shared by all variants of a layout: see :func:`layout_parent_fields`."""
    return layout_parent_fields(docs)


def explode_variants(docs: DataFrame) -> DataFrame:
    """One row per variant child: see :func:`variant_rows`."""
    return variant_rows(docs)


def single_products(docs: DataFrame) -> DataFrame:
    """One row per document without variants: see :func:`single_product_rows`."""
    return single_product_rows(docs)


def parse_prices(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """Add the whole-rupiah value of the price text in ``col``."""
    return df.withColumn(alias or f"{col}_value", price_text(col))


def normalize_weights(df: DataFrame, value: str, unit: str, alias: str = "weight_grams") -> DataFrame:
    """Add the weight in grams; only the exact kilogram unit scales by 1000."""
    v = F.col(value)
    return df.withColumn(alias, F.when(F.col(unit) == KILOGRAM, v * 1000).otherwise(v))


def resolve_variant_options(rows: DataFrame, variants: str = "variants", option_ids: str = "option_ids") -> DataFrame:
    """Add ``options``: the options whose integer id is in the row's id list, as
    ``{key: axis name, value}``, in axis order, then option order."""
    return rows.withColumn("options", resolved_options(F.col(variants), F.col(option_ids)))
