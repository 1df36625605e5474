"""Price bands: seeding, one halving step, paging, and planning bands from prices.

A listing search shows at most ``cap`` items per band, so a crawl halves a bounded band
``[lo, hi]`` into ``[lo, mid]`` and ``[mid + 1, hi]``, ``mid = (lo + hi) div 2``, while its
count exceeds the cap. The halving tree does not depend on the data: every band has one
fixed path from the root ``[0, max_price]``. That makes planning and reachability plain
aggregations and equi-joins over short per-row paths, built with ``aggregate`` inside the
JVM, instead of a crawl-like loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_spark.profiles import BELANJAKU, BELANJAKU_SEARCH_URL, PASARNUSA, PROFILES

BAND = "struct<lo:bigint,hi:bigint,plo:bigint,phi:bigint>"


def _steps(max_price: int) -> int:
    """Halving steps from ``[0, max_price]`` down to a one-price band, plus one."""
    return max(1, int(max_price).bit_length()) + 2


def _shl(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def cap_of(marketplace: Column, caps: dict[str, int] | None = None) -> Column:
    """Items one band can show per marketplace; ``caps`` overrides the profiles."""
    caps = caps or {p.marketplace: p.cap for p in PROFILES.values()}
    expr = F.lit(None).cast("bigint")
    for name, cap in caps.items():
        expr = F.when(marketplace == name, F.lit(cap).cast("bigint")).otherwise(expr)
    return expr


def page_cap_of(marketplace: Column) -> Column:
    return F.when(marketplace == PASARNUSA.marketplace, F.lit(PASARNUSA.page_cap)).when(
        marketplace == BELANJAKU.marketplace, F.lit(BELANJAKU.page_cap))


def listing_url(marketplace: Column, category: Column, lo: Column, hi: Column, page: Column) -> Column:
    """Search URL of one band page; an open upper bound renders as empty text."""
    hi_text = F.coalesce(hi.cast("string"), F.lit(""))
    pn = F.concat(F.lit(PASARNUSA.host + "/p/"), category, F.lit("?page="), page.cast("string"),
                  F.lit("&pmin="), lo.cast("string"), F.lit("&pmax="), hi_text)
    start = ((page - 1) * F.lit(BELANJAKU.page_size)).cast("string")
    bl = F.concat(F.lit(BELANJAKU_SEARCH_URL + "?category="), category, F.lit("&minPrice="),
                  lo.cast("string"), F.lit("&maxPrice="), hi_text, F.lit("&page="),
                  page.cast("string"), F.lit("&start="), start)
    return F.when(marketplace == PASARNUSA.marketplace, pn).when(marketplace == BELANJAKU.marketplace, bl)


def seed_bands(categories: DataFrame, max_price: int = PASARNUSA.max_price) -> DataFrame:
    """Two first-page bands per row: ``[0, max_price]`` and ``[max_price, open)``.

    The two share the boundary ``max_price``; later halves are disjoint.
    """
    seeds = F.array(
        F.struct(F.lit(0).cast("bigint").alias("lo"), F.lit(max_price).cast("bigint").alias("hi")),
        F.struct(F.lit(max_price).cast("bigint").alias("lo"), F.lit(None).cast("bigint").alias("hi")),
    )
    return categories.select("*", F.inline(seeds))


def halving_path(price: Column, max_price: int) -> Column:
    """Bands from the root ``[0, max_price]`` down to ``[price, price]``, each with its
    parent: ``array<struct<lo, hi, plo, phi>>`` (at most 25 entries for 10,000,000)."""
    init = F.struct(
        F.lit(0).cast("bigint").alias("a"), F.lit(max_price).cast("bigint").alias("b"),
        F.lit(None).cast("bigint").alias("pa"), F.lit(None).cast("bigint").alias("pb"),
        F.lit(False).alias("done"), F.array().cast(f"array<{BAND}>").alias("path"),
    )

    def step(acc, _i):
        a, b = acc["a"], acc["b"]
        mid = F.floor((a + b) / 2).cast("bigint")
        leaf = a == b
        left = price <= mid
        here = F.struct(a.alias("lo"), b.alias("hi"), acc["pa"].alias("plo"), acc["pb"].alias("phi"))
        nxt = F.struct(
            F.when(leaf | left, a).otherwise(mid + 1).alias("a"),
            F.when(leaf, b).when(left, mid).otherwise(b).alias("b"),
            a.alias("pa"), b.alias("pb"), leaf.alias("done"),
            F.array_append(acc["path"], here).alias("path"),
        )
        return F.when(acc["done"], acc).otherwise(nxt)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_steps(max_price))), init, step, lambda acc: acc["path"])


def bounded_ancestors(lo: Column, hi: Column, max_price: int) -> Column:
    """Strict ancestors of a bounded band in the halving tree of ``[0, max_price]`` as
    ``array<struct<lo, hi>>``, or NULL when the band is not a node of that tree."""
    anc = "array<struct<lo:bigint,hi:bigint>>"
    init = F.struct(
        F.lit(0).cast("bigint").alias("a"), F.lit(max_price).cast("bigint").alias("b"),
        F.lit(False).alias("done"), F.lit(True).alias("ok"), F.array().cast(anc).alias("path"),
    )

    def step(acc, _i):
        a, b = acc["a"], acc["b"]
        mid = F.floor((a + b) / 2).cast("bigint")
        found = (a == lo) & (b == hi)
        go_left = (hi <= mid) & (lo >= a)
        go_right = (lo >= mid + 1) & (hi <= b)
        moving = ~found & (a < b) & (go_left | go_right)
        here = F.struct(a.alias("lo"), b.alias("hi"))
        nxt = F.struct(
            F.when(go_left, a).otherwise(mid + 1).alias("a"),
            F.when(go_left, mid).otherwise(b).alias("b"),
            F.lit(False).alias("done"), F.lit(True).alias("ok"),
            F.array_append(acc["path"], here).alias("path"),
        )
        stop = F.struct(a.alias("a"), b.alias("b"), F.lit(True).alias("done"),
                        found.alias("ok"), acc["path"].alias("path"))
        return F.when(acc["done"], acc).when(moving, nxt).otherwise(stop)

    res = F.aggregate(F.sequence(F.lit(1), F.lit(_steps(max_price))), init, step)
    return F.when(res["done"] & res["ok"], res["path"])


def open_ancestors(lo: Column, max_price: int) -> Column:
    """Ancestors ``[max_price * 2^j, open)`` of an open band ``[max_price * 2^k, open)``
    under lower-bound doubling, or NULL when ``lo`` is not such a bound."""
    k = F.floor(F.log2(lo / F.lit(float(max_price)))).cast("int")
    k = F.when(lo >= max_price, k)
    exact = _shl(F.lit(max_price).cast("bigint"), k) == lo
    ks = F.sequence(F.lit(0), k - 1)
    path = F.when(k == 0, F.array().cast("array<struct<lo:bigint,hi:bigint>>")).otherwise(
        F.transform(ks, lambda j: F.struct(_shl(F.lit(max_price).cast("bigint"), j).alias("lo"),
                                           F.lit(None).cast("bigint").alias("hi"))))
    return F.when(exact, path)


def split_action(marketplace: Column, lo: Column, hi: Column, n: Column) -> Column:
    """``split`` for a bounded band over the cap with ``lo < hi``; ``overflow`` for any
    other band over the cap; ``accept`` otherwise."""
    over = n > cap_of(marketplace)
    return (F.when(over & hi.isNotNull() & (lo < hi), F.lit("split"))
            .when(over, F.lit("overflow")).otherwise(F.lit("accept")))


def split_price_bands(first_pages: DataFrame) -> DataFrame:
    """One halving step from observed page-1 counts.

    Input rows carry ``run_id, marketplace, category, lo, hi, n``. A split band becomes its
    two halves; others pass through with their action.
    """
    action = split_action(F.col("marketplace"), F.col("lo"), F.col("hi"), F.col("n"))
    mid = F.floor((F.col("lo") + F.col("hi")) / 2).cast("bigint")
    halves = F.array(
        F.struct(F.col("lo").alias("lo"), mid.alias("hi")),
        F.struct((mid + 1).alias("lo"), F.col("hi").alias("hi")),
    )
    same = F.array(F.struct(F.col("lo").alias("lo"), F.col("hi").alias("hi")))
    return (
        first_pages.select("run_id", "marketplace", "category", action.alias("action"),
                           F.when(action == "split", halves).otherwise(same).alias("bands"))
        .select("run_id", "marketplace", "category", F.inline("bands"), "action")
    )


def paginate(bands: DataFrame) -> DataFrame:
    """Pages ``1 .. min(page_count, page_cap)`` of accepted bands; none when ``n = 0``.

    Input rows carry ``marketplace, category, lo, hi, n, page_count``; ``page`` and ``url``
    are added.
    """
    last = F.least(F.col("page_count"), page_cap_of(F.col("marketplace")).cast("bigint")).cast("int")
    return (
        bands.where((F.col("n") > 0) & (last >= 1))
        .withColumn("page", F.explode(F.sequence(F.lit(1), last)))
        .withColumn("url", listing_url(F.col("marketplace"), F.col("category"), F.col("lo"),
                                       F.col("hi"), F.col("page")))
    )


GROUP = ("marketplace", "category")


def lowest_price_items(items: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    """One item per (``group``, item_id), at its lowest price."""
    return items.groupBy(*group, "item_id").agg(F.min("price").alias("price"))


def plan_price_bands(items: DataFrame, max_price: int = PASARNUSA.max_price,
                     caps: dict[str, int] | None = None, group: tuple[str, ...] = GROUP) -> DataFrame:
    """Bands that repeated halving of ``[0, max_price]`` settles on, from prices alone.

    Items are counted per (marketplace, category, price) first, so the explode over each
    price's fixed path works on distinct prices, not on items. A category whose total fits
    the cap settles on the root band and needs no paths. A band is kept when it has items,
    fits the cap (or cannot be halved, ``lo = hi``), and its parent does not fit.
    """
    cap = cap_of(F.col("marketplace"), caps)
    priced = (
        lowest_price_items(items, group)
        .where((F.col("price") >= 0) & (F.col("price") <= max_price))
        .groupBy(*group, "price").agg(F.count(F.lit(1)).alias("c"))
    )
    totals = priced.groupBy(*group).agg(F.sum("c").alias("n"))
    root_fits = (F.col("n") <= cap) | F.lit(max_price == 0)
    roots = totals.where(root_fits).select(
        *group, F.lit(0).cast("bigint").alias("lo"),
        F.lit(max_price).cast("bigint").alias("hi"), F.col("n").cast("bigint").alias("n"),
        (F.col("n") > cap).alias("overflow"))
    wide = priced.join(totals.where(~root_fits).select(*group), list(group), "left_semi")
    per_band = (
        wide.select(*group, "c",
                    F.explode(halving_path(F.col("price"), max_price)).alias("b"))
        .groupBy(*group, F.col("b.lo").alias("lo"), F.col("b.hi").alias("hi"),
                 F.col("b.plo").alias("plo"), F.col("b.phi").alias("phi"))
        .agg(F.sum("c").alias("n"))
    )
    parents = per_band.select(*group, F.col("lo").alias("plo"),
                              F.col("hi").alias("phi"), F.col("n").alias("pn"))
    fits = per_band.where((F.col("n") <= cap) | (F.col("lo") == F.col("hi")))
    split = (
        fits.join(parents, [*group, "plo", "phi"], "left")
        .where(F.col("plo").isNull() | (F.col("pn") > cap))
        .select(*group, "lo", "hi", F.col("n").cast("bigint").alias("n"),
                (F.col("n") > cap).alias("overflow"))
    )
    return roots.unionByName(split)


def extend_open_band(items: DataFrame, max_price: int = PASARNUSA.max_price,
                     caps: dict[str, int] | None = None) -> DataFrame:
    """Cover items priced at or above ``max_price`` by doubling the open band's lower bound.

    While more than ``cap`` items are priced at least ``lo``, the closed band
    ``[lo, 2*lo - 1]`` is emitted and ``lo`` doubles; then the open band ``[lo, open)``.
    Each item falls in the bucket ``k`` with ``max_price * 2^k <= price < max_price *
    2^(k+1)``; a reverse running sum over buckets is the count at or above each bound, so
    the loop becomes one small window over per-bucket counts. Empty bands are left out.
    """
    from pyspark.sql.window import Window

    base = F.lit(max_price).cast("bigint")
    p = F.col("price")
    k0 = F.floor(F.log2(p / F.lit(float(max_price)))).cast("int")
    k1 = F.when(_shl(base, k0 + 1) <= p, k0 + 1).when(_shl(base, k0) > p, k0 - 1).otherwise(k0)
    buckets = (
        lowest_price_items(items).where(p >= max_price)
        .select("marketplace", "category", k1.alias("k"))
        .groupBy("marketplace", "category", "k").agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy("marketplace", "category").orderBy(F.col("k").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cap = cap_of(F.col("marketplace"), caps)
    tails = buckets.withColumn("tail", F.sum("c").over(w)).withColumn("closed", F.col("tail") > cap)
    closed = tails.where("closed").select(
        "marketplace", "category", _shl(base, F.col("k")).alias("lo"),
        (_shl(base, F.col("k") + 1) - 1).alias("hi"), F.col("c").cast("bigint").alias("n"))
    open_band = (
        tails.groupBy("marketplace", "category")
        .agg(F.max(F.when(F.col("closed"), F.col("k"))).alias("kmax"),
             F.sum(F.when(~F.col("closed"), F.col("c"))).alias("n"))
        .where(F.col("n") > 0)
        .select("marketplace", "category",
                _shl(base, F.coalesce(F.col("kmax") + 1, F.lit(0))).alias("lo"),
                F.lit(None).cast("bigint").alias("hi"), F.col("n").cast("bigint").alias("n"))
    )
    return closed.unionByName(open_band)


def profile_for(marketplace: str):
    return PROFILES[marketplace]


def seed_price_bands(categories: DataFrame, max_price: int = PASARNUSA.max_price) -> DataFrame:
    """``(category, lo, hi)`` rows: the two seed bands of every category row."""
    return seed_bands(categories, max_price)


def listing_requests(band_pages: DataFrame) -> DataFrame:
    """Add the search ``url`` to rows of ``marketplace, category, lo, hi, page``."""
    return band_pages.withColumn("url", listing_url(F.col("marketplace"), F.col("category"), F.col("lo"),
                                                    F.col("hi"), F.col("page")))


def paginate_bands(counted_bands: DataFrame) -> DataFrame:
    """Pages of counted bands: see :func:`paginate`."""
    return paginate(counted_bands)


# DuckDB statement of the seeded first-page requests over the tables registered as views.
SEED_LISTING_REQUESTS_SQL = r"""
WITH s AS (
  SELECT seq, run_id, queue, regexp_replace(value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS v
  FROM queue_entries WHERE queue IN ('pasarnusa_discovery:start_urls', 'belanjaku_discovery:start_urls')),
d AS (
  SELECT seq, run_id, queue,
    CASE WHEN coalesce((CASE WHEN json_valid(v) THEN json_type(v) END) = 'OBJECT', false) AND starts_with(v, '{')
         THEN CASE WHEN json_extract(v, '$.category_slug') IS NOT NULL THEN json_extract_string(v, '$.category_slug')
                   WHEN json_extract(v, '$.url') IS NOT NULL THEN json_extract_string(v, '$.url') END
         ELSE nullif(v, '') END AS value
  FROM s),
b AS (SELECT * FROM d, (VALUES (0, 10000000), (10000000, NULL)) t(lo, hi) WHERE value IS NOT NULL)
SELECT seq, run_id,
  CASE WHEN queue LIKE 'pasarnusa%' THEN 'pasarnusa' ELSE 'belanjaku' END AS marketplace,
  CAST(lo AS BIGINT) AS lo, CAST(hi AS BIGINT) AS hi,
  CASE WHEN queue LIKE 'pasarnusa%'
       THEN 'https://www.pasarnusa.example/p/' || value || '?page=1&pmin=' || lo || '&pmax=' || coalesce(CAST(hi AS VARCHAR), '')
       ELSE 'https://www.belanjaku.example/backend/search/products?category=' || regexp_extract(value, '([^/]*)$', 1)
            || '&minPrice=' || lo || '&maxPrice=' || coalesce(CAST(hi AS VARCHAR), '') || '&page=1&start=0' END AS url
FROM b
"""
