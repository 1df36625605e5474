"""JSON-lines product feeds: load with quarantine, write sharded feeds, append, merge.

A feed line is one product object with the 19 product members. Loading never fails on a
bad line: lines that are not one JSON object go to a rejects table with a reason.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_spark.functions.columns import json_double, json_int, present, strip_ws
from catalog_spark.schemas import OPTION, OPTIONS, PRODUCT_COLUMNS, PRODUCT_DDL, PRODUCT_SCHEMA

_INT_FIELDS = ("price", "strike_price", "stock", "review_count", "view_count", "sale_count")
_TEXT_FIELDS = ("name", "description", "url", "marketplace", "category_breadcrumb", "weight",
                "brand", "shop_name", "shop_domain")


def _members(line):
    """Members of a line that is one JSON object and nothing else.

    The parser stops after the first object, so the line is read as the only element of a list.
    """
    text = strip_ws(line)
    objects = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>")
    return F.when(text.startswith("{") & (F.size(objects) == 1), objects[0])


def _options(raw):
    """A list of ``{key, value}`` objects; a lone object is a one-element list."""
    t = strip_ws(raw)
    return (
        F.when(t.startswith("["), F.from_json(t, OPTIONS))
        .when(t.startswith("{"), F.array(F.from_json(t, OPTION)))
    )


def _string_list(raw):
    t = strip_ws(raw)
    return F.when(t.startswith("["), F.from_json(t, "array<string>"))


def parse_feed_lines(lines: DataFrame, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Typed product rows of every line that is one JSON object.

    The line is parsed once into its top-level members; each product column takes the
    member of the same name. Integers come from JSON integers or text holding one, rating
    from any number; other values are NULL. Text stays exactly as written.
    """
    return present(lines, keep, _members("line"), "_m").select(*keep, *_product_columns(F.col("_m")))


def loaded_lines(lines: DataFrame, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """All lines with their typed product columns and ``loaded``, which is false for rejects; parses each line once."""
    parsed = lines.select(*keep, "line", _members("line").alias("_m"))
    return parsed.select(*keep, "line", F.col("_m").isNotNull().alias("loaded"), *_product_columns(F.col("_m")))


def reject_reason(line: str):
    return F.when(F.col(line).rlike(r"^\s*$"), F.lit("blank")).otherwise(F.lit("invalid"))


def _product_columns(m):
    """The 19 typed product columns from the members of a line."""
    cols = []
    for name in PRODUCT_COLUMNS:
        raw = m[name]
        if name in _INT_FIELDS:
            c = json_int(raw)
        elif name == "rating":
            c = json_double(raw)
        elif name == "options":
            c = _options(raw)
        elif name in ("image_urls", "categories"):
            c = _string_list(raw)
        else:
            c = raw
        cols.append(c.cast(PRODUCT_SCHEMA[name].dataType).alias(name))
    return cols


def field_coverage(lines: DataFrame) -> DataFrame:
    """Per feed and product field: ``(marketplace, stamp, field, n_lines, n_filled, n_lost)``.

    A value is filled unless it is NULL, an empty list or blank text. It is lost if the line
    has a member for a number column that the load can't read. Every field has a row in every
    feed with a readable line, so a field that a site stopped filling shows up as 0.
    """
    def filled(name):
        kind = PRODUCT_SCHEMA[name].dataType.typeName()
        has = {"array": F.size(name) > 0, "string": F.col(name).rlike(r"(?U)\S")}.get(kind, F.lit(True))
        return F.count_if(F.col(name).isNotNull() & has)

    def lost(name):
        number = name in _INT_FIELDS or name == "rating"
        return F.count_if(F.col("_m")[name].isNotNull() & F.col(name).isNull()) if number else F.lit(0).cast("bigint")

    rows = present(lines, ("path",), _members("line"), "_m").select("path", "_m", *_product_columns(F.col("_m")))
    feed = F.regexp_replace(F.element_at(F.split("path", "/"), 2), "_products$", "")
    return (
        rows.groupBy(feed.alias("feed"), feed_stamp(F.col("path")).alias("stamp"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.array(*(
            F.struct(F.lit(c).alias("field"), filled(c).alias("n_filled"), lost(c).alias("n_lost"))
            for c in PRODUCT_COLUMNS)).alias("fields"))
        .select(F.col("feed").alias("marketplace"), "stamp", "n_lines", F.explode("fields").alias("f"))
        .select("marketplace", "stamp", "f.field", "n_lines", "f.n_filled", "f.n_lost")
    )


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not one JSON object: ``(path, line_no, reason)``.

    ``blank`` for empty or white-space lines, otherwise ``invalid`` (cut off, or JSON that
    is not an object).
    """
    return (
        lines.where(_members("line").isNull())
        .select("path", "line_no", reject_reason("line").alias("reason"))
    )


def feed_stamp(path) -> F.Column:
    """The run stamp of a feed path ``feeds/<name>/<yyyyMMdd-HHmmss>/<shard>.jl``."""
    return F.element_at(F.split(path, "/"), 3)


def run_stamp(now: _dt.datetime | None = None) -> str:
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%d-%H%M%S")


def write_feed(df: DataFrame, root: str, name: str, stamp: str, shards: int | None = None) -> str:
    """Write product rows as UTF-8 JSON lines under ``<root>/feeds/<name>/<stamp>/``, in
    ``shards`` files or one per task; NULL members are written, not dropped."""
    path = f"{root.rstrip('/')}/feeds/{name}/{stamp}"
    rows = df.select(*PRODUCT_COLUMNS)
    (
        (rows.repartition(shards) if shards else rows)
        .write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )
    return path


def export_product_feeds(df: DataFrame, root: str, stamp: str, shards: int | None,
                         marketplaces: list[str]) -> list[str]:
    """One feed folder per marketplace, ``<marketplace>_products/<stamp>``."""
    return [
        write_feed(df.where(F.col("marketplace") == m), root, f"{m}_products", stamp, shards)
        for m in marketplaces
    ]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines feed files against the fixed 19-field schema."""
    return spark.read.schema(PRODUCT_DDL).option("mode", "PERMISSIVE").json(path)


def append_products(df: DataFrame, path: str) -> None:
    """Append loaded rows to the product table, partitioned by feed stamp and marketplace.

    Dynamic partition overwrite makes a rerun of a stamp replace only that stamp's
    partitions, while earlier stamps stay.
    """
    (
        df.withColumn("stamp", feed_stamp(F.col("path")))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("stamp", "marketplace")
        .parquet(path)
    )


def append_run(products: DataFrame, path: str, stamp: str) -> None:
    """Append a run's product rows under ``stamp``; rerunning the stamp replaces only its
    partitions."""
    (
        products.select(*PRODUCT_COLUMNS).withColumn("stamp", F.lit(stamp))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("stamp", "marketplace")
        .parquet(path)
    )


def latest_per_url(rows: DataFrame) -> DataFrame:
    """Per (marketplace, url) the row of the newest feed: greatest stamp, then path, then
    line_no. A grouped ``max`` over a struct combines on the map side, so a hot URL or shop
    never gathers its rows in one task."""
    latest = (
        rows.where(F.col("url").isNotNull() & F.col("marketplace").isNotNull())
        .select("marketplace", "url",
                F.struct(feed_stamp(F.col("path")).alias("stamp"), "path", "line_no",
                         "name", "price", "stock").alias("r"))
        .groupBy("marketplace", "url")
        .agg(F.max("r").alias("r"))
    )
    return latest.select("marketplace", "url", "r.*")


def merge_current(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge newly loaded latest rows into a current-products table of the same columns.

    A newer row replaces an older one; an older one never replaces a newer one.
    """
    both = current.unionByName(incoming).select(
        "marketplace", "url", F.struct("stamp", "path", "line_no", "name", "price", "stock").alias("r"))
    return both.groupBy("marketplace", "url").agg(F.max("r").alias("r")).select("marketplace", "url", "r.*")


# DuckDB statement of the feed rejects over the tables registered as views.
FEED_REJECT_LINES_SQL = r"""
WITH s AS (SELECT path, line_no, line,
                  regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t FROM feed_lines)
SELECT path, line_no,
       CASE WHEN t = '' THEN 'blank' ELSE 'invalid' END AS reason
FROM s
WHERE NOT (starts_with(t, '{') AND coalesce((CASE WHEN json_valid(t) THEN json_type(t) END) = 'OBJECT', false))
"""
