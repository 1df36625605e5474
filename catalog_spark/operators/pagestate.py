"""The JSON state object that pasarnusa pages embed in ``window.__cache=...``.

The state is a flat map from id to entity; entities point at each other as
``{"id": ...}``. It is cut out of the page text and parsed into a
``map<string,string>``, which keeps document order and null members, so lookups by id
happen inside the row without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_spark.profiles import PASARNUSA_STATE_END, PASARNUSA_STATE_MARKER
from catalog_spark.schemas import STATE_ENTITY


def state_text(page: Column | str) -> Column:
    """Text after the first marker up to the first ``}};`` after it, keeping ``}}``."""
    page = F.col(page) if isinstance(page, str) else page
    start = F.locate(PASARNUSA_STATE_MARKER, page)
    begin = start + F.lit(len(PASARNUSA_STATE_MARKER))
    end = F.call_function("locate", F.lit(PASARNUSA_STATE_END), page, begin)
    return F.when((start > 0) & (end > 0),
                  F.call_function("substring", page, begin, end - begin + F.lit(2)))


def state_map(page: Column | str) -> Column:
    """The state as ``map<string,string>`` (values are raw JSON text), or NULL when the
    page has no marker or the cut text is not a JSON object."""
    text = state_text(page)
    return F.when(text.startswith("{"), F.from_json(text, "map<string,string>"))


def state_reason(page: Column | str) -> Column:
    """Why a page has no usable state: ``no_body``, ``no_state`` or ``invalid_state``."""
    page = F.col(page) if isinstance(page, str) else page
    text = state_text(page)
    return (
        F.when(page.isNull(), F.lit("no_body"))
        .when(text.isNull(), F.lit("no_state"))
        .when(state_map(page).isNull(), F.lit("invalid_state"))
    )


def first_key(m: Column, prefix: str, how: str = "startswith") -> Column:
    """The first key, in document order, that starts with (or contains) ``prefix``."""
    keys = F.map_keys(m)
    if how == "startswith":
        hit = F.filter(keys, lambda k: k.startswith(prefix))
    else:
        hit = F.filter(keys, lambda k: k.contains(prefix))
    return F.get(hit, 0)


def entity(m: Column, key: Column) -> Column:
    """Parse the entity stored under ``key`` with the fields the walks read."""
    return F.from_json(m[key], STATE_ENTITY)


def pasarnusa_state_pages(captures: DataFrame | None, category_pages: DataFrame | None) -> DataFrame:
    """Status-200 pasarnusa pages with a body: ``(page_key, page)`` from captures
    (discovery stage) and category pages."""
    parts = []
    if captures is not None:
        parts.append(
            captures.where((F.col("marketplace") == "pasarnusa") & (F.col("stage") == "discovery")
                           & (F.col("status") == 200) & F.col("body").isNotNull())
            .select("page_key", F.col("body").alias("page"))
        )
    if category_pages is not None:
        parts.append(
            category_pages.where((F.col("marketplace") == "pasarnusa") & (F.col("status") == 200)
                                 & F.col("html").isNotNull())
            .select("page_key", F.col("html").alias("page"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_page_state(pages: DataFrame) -> DataFrame:
    """Top-level state members of each page in document order.

    Returns ``(page_key, pos, key, value)``: ``pos`` is 1-based, and ``value`` is the
    member's JSON text (a null member is ``null``). Pages without valid state give no rows.
    Copies of a page (same ``page_key``) collapse after the explode, where rows are small.
    """
    text = state_text("page")
    exact = F.when(text.startswith("{"), F.from_json(text, "map<string,variant>"))
    # Objects and arrays keep their own text, in member order. Other values are told apart by
    # a variant: the text alone doesn't say whether 1 was quoted. A variant rejects duplicate
    # keys inside a member; such a state falls back to quoting what is no JSON literal.
    raw = F.from_json(text, "map<string,string>")
    loose = F.transform_values(raw, lambda _k, v: F.when(v.isNull(), F.lit("null")).when(
        v.rlike(r"^([\{\[].*|-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|true|false|null)$"), v).otherwise(
        F.regexp_extract(F.to_json(F.array(v)), r"^\[(.*)\]$", 1)))

    def value(own, typed):
        written = F.to_json(typed)
        return F.when(written.rlike(r"^[\{\[]"), own).otherwise(F.coalesce(written, F.lit("null")))

    exact_rows = F.zip_with(F.map_entries(raw), F.map_entries(exact), lambda r, e: F.struct(
        e["key"].alias("key"), value(r["value"], e["value"]).alias("value")))
    loose_rows = F.transform(F.map_entries(loose), lambda e: F.struct(
        e["key"].alias("key"), e["value"].alias("value")))
    members = F.when(text.startswith("{"), F.coalesce(exact_rows, loose_rows))
    return (
        pages.select("page_key", F.posexplode(members).alias("p0", "m"))
        .select("page_key", (F.col("p0") + 1).cast("int").alias("pos"), F.col("m.key").alias("key"),
                F.col("m.value").alias("value"))
        .dropDuplicates(["page_key", "pos"])
    )


def page_state_rejects(pages: DataFrame) -> DataFrame:
    """Pages whose state cannot be used: ``(page_key, reason)``."""
    return (
        pages.select("page_key", state_reason("page").alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["page_key"])
    )
