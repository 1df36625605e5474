"""The market behind the catalogue: size of each category, and like offers on both marketplaces."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_spark.functions.columns import json_truncated, price_text
from catalog_spark.operators import layout as L
from catalog_spark.operators.listings import band_of_url, discovery_captures, listed_entities, listed_json_products
from catalog_spark.operators.summary import FIRST_HOP_MARK, summary_documents, summary_fields, summary_product_rows
from catalog_spark.profiles import BELANJAKU, PASARNUSA
from catalog_spark.session import materialize

PATH_SEPARATOR = " > "
#: Least share of common words of two like names, as a fraction.
LIKE = (3, 5)
#: Names of up to this many words are matched by all words that they share, longer ones in pairs.
SHORT_NAME = 8
#: Very common words that have a bit of their own, at most 62.
COMMON_WORDS = 62


def latest_products(captures: DataFrame) -> DataFrame:
    """One row per product, not per variant, from its latest document: ``(marketplace, url,
    shop_domain, categories, sale_count, price)``, at the lowest price of its variants."""
    layout = F.col("layout")
    variants = L.component(layout, L.VARIANTS)["children"]
    cheapest = F.array_min(F.transform(F.filter(variants, lambda c: c["productURL"].isNotNull()),
                                       lambda c: json_truncated(c["price"])))
    single = json_truncated(L.component(layout, L.CONTENT)["price"]["value"])
    pn = L.layout_documents(captures).where(layout["basicInfo"]["url"].isNotNull()).select(
        F.lit(PASARNUSA.marketplace).alias("marketplace"), layout["basicInfo"]["url"].alias("url"), "seq", "pos",
        *L.parent_fields(layout), F.when(L.has_component(layout, L.VARIANTS), cheapest).otherwise(single).alias("price"))
    bl = summary_documents(captures, ("seq",)).where(F.col("url").contains(FIRST_HOP_MARK)).select(
        F.lit(BELANJAKU.marketplace).alias("marketplace"), "seq", F.lit(1).alias("pos"), *summary_fields(F.col("d")))
    facts = ["shop_domain", "categories", "sale_count", "price"]
    columns = ["marketplace", "url", "seq", "pos", *facts]
    return (
        pn.select(*columns).unionByName(bl.select(*columns)).where(F.col("url").isNotNull())
        .groupBy("marketplace", "url").agg(F.max_by(F.struct(*facts), F.struct("seq", "pos")).alias("p"))
        .select("marketplace", "url", "p.*")
    )


def category_market_report(captures: DataFrame) -> DataFrame:
    """Products, shops, median price, units sold and sales value per marketplace and category.

    A product counts at every level of its category path. The median is the smallest price that
    half of the priced products don't exceed; missing numbers add nothing to the sums.
    """
    levels = F.transform(F.sequence(F.lit(1), F.size("categories")),
                         lambda n: F.array_join(F.slice("categories", F.lit(1), n), PATH_SEPARATOR))
    placed = latest_products(captures).select(
        "*", F.explode(F.when(F.size("categories") > 0, F.array_distinct(levels))).alias("path"))
    sold = F.coalesce("sale_count", F.lit(0))
    return placed.groupBy("marketplace", "path").agg(
        F.count(F.lit(1)).alias("n_products"), F.count_distinct("shop_domain").alias("n_shops"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").cast("bigint").alias("median_price"),
        F.sum(sold).alias("n_sold"), F.sum(F.coalesce(F.col("price") * sold, F.lit(0))).alias("sales_value"))


def listed_products(captures: DataFrame) -> DataFrame:
    """Every product of every listing page: ``(marketplace, seq, category, pos, id, name, price)``."""
    pages = discovery_captures(captures, (200,)).select("seq", "marketplace", band_of_url()[0], "body")
    keep = ("marketplace", "seq", "category")
    pn = listed_entities(pages.where(F.col("marketplace") == PASARNUSA.marketplace), keep).select(
        *keep, "pos", F.col("url").alias("id"), "name", price_text("price_text").alias("price"))
    bl = listed_json_products(pages.where(F.col("marketplace") == BELANJAKU.marketplace), keep).select(
        *keep, "pos", F.col("formatted_id").alias("id"), "name", json_truncated("min_price").alias("price"))
    return pn.unionByName(bl).where(F.col("id").isNotNull())


def listed_offers(listed: DataFrame) -> DataFrame:
    """Every listed product once, as last listed: ``(marketplace, id, price, words)``.

    ``words`` are the distinct lower-cased words of its name, in order; offers without a
    price or a name are left out.
    """
    words = F.filter(F.split(F.lower("o.name"), r"(?U)\s+"), lambda w: w != "")
    return (
        listed.groupBy("marketplace", "id")
        .agg(F.max_by(F.struct("name", "price"), F.struct("seq", -F.col("pos"))).alias("o"))
        .select("marketplace", "id", "o.price", F.array_sort(F.array_distinct(words)).alias("words"))
        .where(F.col("price").isNotNull() & (F.size("words") > 0))
    )


def _shared_places() -> list[tuple[int, list[int]]]:
    """``(n_words, places)``: where the words stand that a short name may have in common with a like one."""
    part, whole = LIKE
    return [(n, list(places)) for n in range(1, SHORT_NAME + 1)
            for shared in range(-(-part * n // whole), n + 1) for places in combinations(range(n), shared)]


def _meeting_words(names: DataFrame) -> DataFrame:
    """``(words, meeting, ids, earlier)``: groups of words of each name, one of which every like name has too.

    Two short names meet on all words that they have in common; ``ids`` is null. Where one of two names is
    longer, they meet on two: both have the rarest two of their common words among their own rarest. They
    may meet on others too. ``ids`` has a number for each word, and ``earlier`` the bits of the very common
    words that come before the second: names that share one have met on a rarer two.
    """
    part, whole = LIKE
    places = names.sparkSession.createDataFrame(_shared_places(), "n_words int, places array<int>")
    short = names.select("words", F.size("words").alias("n_words")).join(F.broadcast(places), "n_words").select(
        "words", F.transform("places", lambda i: F.get("words", i)).alias("meeting"),
        F.lit(None).cast("array<bigint>").alias("ids"), F.lit(0).cast("bigint").alias("earlier"))

    each = names.where(F.size("words") * whole >= (SHORT_NAME + 1) * part).select("words", F.explode("words").alias("word"))
    counts = materialize(each.groupBy("word").count().withColumn("id", F.monotonically_increasing_id()))
    common = F.array(*(F.lit(r.word) for r in counts.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).collect())).cast("array<string>")
    place = F.array_position(common, F.col("word")).cast("int")
    bit = F.when(place > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), place)).otherwise(0)
    rare = each.join(counts.withColumn("bit", bit), "word").groupBy("words").agg(
        F.array_sort(F.collect_list(F.struct("count", "word", "id", "bit"))).alias("w"))
    n_words = F.size("w")
    rare = rare.select("words", F.col("w.id").alias("ids"), F.slice(
        "w", F.lit(1), n_words - F.ceil(n_words * part / whole).cast("int") + 2).alias("rarest"))

    def pair(a: Column, b: Column, n_before: Column) -> Column:
        before = F.aggregate(F.slice("rarest", F.lit(1), n_before), F.lit(0).cast("bigint"), lambda bits, w: bits + w["bit"])
        return F.struct(F.array(a["word"], b["word"]).alias("meeting"), (before - a["bit"]).alias("earlier"))

    pairs = F.flatten(F.transform("rarest", lambda a, i: F.transform(
        F.slice("rarest", i + 2, F.size("rarest")), lambda b, j: pair(a, b, i + j + 1))))
    return short.unionByName(rare.select("words", "ids", F.explode(pairs).alias("p")).select("words", "p.meeting", "ids", "p.earlier"))


def match_offers(captures: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """For each pasarnusa offer the belanjaku offer with the most similar name, if one is like it:
    ``(url, price, other_id, other_price, similarity, price_gap)``.

    ``listed`` has the listed products of the captures, if they are known already. Of the belanjaku offers
    whose short names have the same number of words and share a set of them, only the cheapest can be the
    answer, so short names are never compared in pairs. A set that is not all that two names share makes
    them less similar than they are, and their full set wins.
    """
    part, whole = LIKE
    offers = materialize(listed_offers(listed_products(captures) if listed is None else listed))
    mine = offers.where(F.col("marketplace") == PASARNUSA.marketplace)
    theirs = (offers.where(F.col("marketplace") == BELANJAKU.marketplace)
              .groupBy("words").agg(F.min(F.struct("price", "id")).alias("offer")))
    # numbered from the cheapest
    theirs = materialize(theirs.orderBy("offer").withColumn("nr", F.monotonically_increasing_id()))
    meeting = materialize(_meeting_words(offers.select("words").distinct()))
    left = meeting.join(mine.select("words").distinct(), "words", "left_semi").withColumn("n_words", F.size("words"))
    right = meeting.join(theirs, "words").select(
        "meeting", "nr", F.size("words").alias("n_other"), F.col("ids").alias("other_ids"), F.col("earlier").alias("other_earlier"))

    cheapest = right.where("other_ids is null").groupBy("meeting", "n_other").agg(F.min("nr").alias("nr"))
    short = left.where("ids is null").join(cheapest, "meeting").select("words", "n_words", "n_other", F.size("meeting").alias("n"), "nr")
    n_least, n_most = F.least("n_words", "n_other"), F.greatest("n_words", "n_other")
    pairs = left.where("ids is not null").join(right.where("other_ids is not null"), "meeting").where(
        (F.col("earlier").bitwiseAND(F.col("other_earlier")) == 0) & (n_most > SHORT_NAME) & (n_least * whole >= n_most * part))
    long = pairs.select("words", "n_words", "n_other", F.size(F.array_intersect("ids", "other_ids")).alias("n"), "nr")
    alike = short.unionByName(long.groupBy("words", "n_words", "n_other", "n").agg(F.min("nr").alias("nr")))
    of = F.col("n_words") + F.col("n_other") - F.col("n")
    best = alike.where(F.col("n") * whole >= of * part).groupBy("words").agg(
        F.min(F.struct((-F.col("n") / of).alias("unlike"), "nr")).alias("b")).select("words", "b.*")
    return mine.join(best.join(theirs.select("nr", "offer"), "nr"), "words").select(
        F.col("id").alias("url"), "price", F.col("offer.id").alias("other_id"), F.col("offer.price").alias("other_price"),
        (-F.col("unlike")).alias("similarity"), (F.col("offer.price") - F.col("price")).alias("price_gap"))


def map_categories(captures: DataFrame) -> DataFrame:
    """The belanjaku category that sells the same products as each pasarnusa category: ``(category, n_pairs,
    other_category, n_agree, share)``.

    A pair of like offers speaks for every category that lists its belanjaku product; the category with
    the most pairs is taken, the first by name of equal ones. Listings without a category don't count.
    """
    listed = materialize(listed_products(captures))
    placed = listed.where(F.col("category").isNotNull())
    mine = placed.where(F.col("marketplace") == PASARNUSA.marketplace).select("category", F.col("id").alias("url")).distinct()
    theirs = placed.where(F.col("marketplace") == BELANJAKU.marketplace).select(
        F.col("category").alias("other_category"), F.col("id").alias("other_id")).distinct()
    pairs = materialize(match_offers(captures, listed).select("url", "other_id").join(mine, "url"))
    votes = pairs.join(theirs, "other_id").groupBy("category", "other_category").agg(F.count(F.lit(1)).alias("n_agree"))
    best = votes.groupBy("category").agg(F.min(F.struct((-F.col("n_agree")).alias("votes"), "other_category")).alias("b"))
    agree = F.coalesce(-F.col("b.votes"), F.lit(0))
    return pairs.groupBy("category").agg(F.count(F.lit(1)).alias("n_pairs")).join(best, "category", "left").select(
        "category", "n_pairs", "b.other_category", agree.alias("n_agree"), (agree / F.col("n_pairs")).alias("share"))


def refresh_product_prices(captures: DataFrame) -> DataFrame:
    """Fetched products at their newest price: ``(marketplace, url, fetched_price, price, seen_at)``.

    A product's page is fetched once, but every later crawl lists it. If its newest priced listing is later than
    its newest document, that price counts. Newest goes by time of receipt, since captures arrive late.
    """
    keep = ("page_key", "fetched_at")
    pasarnusa, belanjaku = F.lit(PASARNUSA.marketplace).alias("marketplace"), F.lit(BELANJAKU.marketplace).alias("marketplace")
    when = F.struct("fetched_at", "page_key", (-F.col("pos")).alias("place"))
    documents = L.layout_documents(captures, keep).withColumn("own_url", F.col("layout.basicInfo.url")).where(F.col("own_url").isNotNull())
    rows = L.layout_product_rows(documents, (*keep, "pos", "own_url")).select(pasarnusa, F.col("own_url").alias("url"), when.alias("at"), "price")
    summaries = summary_product_rows(captures.withColumn("asked", F.col("url")), (*keep, "asked")).where(F.col("asked").contains(FIRST_HOP_MARK))
    rows = rows.unionByName(summaries.withColumn("pos", F.lit(1)).select(belanjaku, F.col("asked").alias("url"), when.alias("at"), "price"))
    fetched = rows.groupBy("marketplace", "url", "at").agg(F.min("price").alias("price")).withColumn("fetched", F.lit(True))
    pages = discovery_captures(captures, (200,)).select("marketplace", *keep, "body")
    listed = listed_entities(pages.where(F.col("marketplace") == PASARNUSA.marketplace), keep).select(
        pasarnusa, "url", when.alias("at"), price_text("price_text").alias("price")).unionByName(
        listed_json_products(pages.where(F.col("marketplace") == BELANJAKU.marketplace), keep).select(
            belanjaku, "url", when.alias("at"), json_truncated("min_price").alias("price")))
    priced = listed.where(F.col("url").isNotNull() & F.col("price").isNotNull()).withColumn("fetched", F.lit(False))
    newest = {name: F.max(F.when(own, F.struct("at", "price"))).alias(name) for name, own in (("document", F.col("fetched")), ("listing", ~F.col("fetched")))}
    both = fetched.unionByName(priced).groupBy("marketplace", "url").agg(*newest.values()).where(F.col("document").isNotNull())
    later = F.coalesce(F.col("listing.at.fetched_at") > F.col("document.at.fetched_at"), F.lit(False))
    shown = F.when(later, F.col("listing")).otherwise(F.col("document"))
    return both.select("marketplace", "url", F.col("document.price").alias("fetched_price"), shown["price"].alias("price"),
                       shown["at"]["fetched_at"].alias("seen_at"))
