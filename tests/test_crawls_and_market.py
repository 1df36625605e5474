"""Crawl and market jobs: against plain Python, and on small cases made up for the tests."""

import collections
import os
import random

import pytest
from pyspark.sql import functions as F

from catalog_spark import jobs
from catalog_spark.operators import categories, market
from catalog_spark.plans import catalog
from catalog_spark.sources import feeds, tables
from tests import brute, brute_crawls, compare
from tests.rows import capture, captures_df, state_page

JOBS = ["feed_field_coverage", "category_market_report", "match_offers", "seed_crawl_run", "listing_changes",
        "trace_discovered_products", "map_categories", "refresh_product_prices"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_plain_python(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, path)
    assert compare.diff(compare.spark_rows(df), compare.brute_rows(getattr(brute_crawls, name)(path), df.columns)) == ""


def test_rerun_of_a_seeded_run_replaces_only_that_run(spark, data_dir, tmp_path):
    folder, root, seeds = os.path.join(data_dir, "sf0.001"), str(tmp_path / "stages"), tmp_path / "seeds.csv"
    seeds.write_text("url\nhttps://www.belanjaku.example/c4/made-up/XX-1\n")
    first = sorted(jobs.seed_crawl_run(spark, folder, "a", root).collect())
    other = sorted(jobs.seed_crawl_run(spark, folder, "b", root, str(seeds)).collect())
    assert sorted(jobs.seed_crawl_run(spark, folder, "a", root).collect()) == first != other
    assert any(r.value.endswith("XX-1") for r in other) and not any(r.value.endswith("XX-1") for r in first)


def test_offers_match_whatever_the_case_order_and_spaces_of_names(spark):
    state = {"$ROOT_QUERY.searchProduct": {"products": [{"id": "a"}, {"id": "b"}]},
             "a": {"url": "u1", "name": "Red PAN big red", "price": "Rp1.000"}, "b": {"url": "u2", "name": " ", "price": "Rp5"}}
    listing = {"data": {"products": [{"formattedId": i, "itemSku": i, "name": n, "price": {"minPrice": p}} for i, n, p in (
        ("m3", "big red pan", 900), ("m2", "pan red  big", 900), ("m1", "big red pot", 1), ("m0", "red big pan", None))]}}
    caps = captures_df(spark, [capture(1, state_page(state), stage="discovery"),
                               capture(2, listing, marketplace="belanjaku", stage="discovery")])
    assert [tuple(r) for r in market.match_offers(caps).collect()] == [("u1", 1000, "m2", 900, 1.0, -100)]


def test_like_names_always_meet(spark):
    random_, names = random.Random(4), set()
    for _ in range(500):
        n = random_.choice([1, 2, 3, 4, 5, 7, 9, 11, 12, 13, 14, 18, 20])
        names.add(tuple(sorted({f"w{random_.randrange(max(3, int(n * 1.5)))}" for _ in range(n)})))
    groups = collections.defaultdict(set)
    for r in market._meeting_words(spark.createDataFrame([(list(x),) for x in names], "words array<string>")).collect():
        groups[tuple(r.meeting)].add(tuple(r.words))
    met = {(a, b) for group in groups.values() for a in group for b in group}
    like = {(a, b) for a in names for b in names if 5 * len({*a} & {*b}) >= 3 * len({*a} | {*b})}
    assert len(like) > 2 * len(names) and like <= met


def test_field_coverage_counts_blank_and_unreadable_values(spark):
    lines = ['{"name":" ","price":"12","stock":"many","image_urls":[]}', '{"name":"x","price":0}', "{broken"]
    df = spark.createDataFrame([(f"feeds/shop_products/20260101-000000/{i}.jl", i, x) for i, x in enumerate(lines)],
                               "path string, line_no long, line string")
    got = {r.field: (r.marketplace, r.n_lines, r.n_filled, r.n_lost) for r in feeds.field_coverage(df).collect()}
    assert len(got) == 19 and got["name"] == got["name"][:2] + (1, 0) and got["price"] == ("shop", 2, 2, 0)
    assert got["stock"] == ("shop", 2, 0, 1) and got["image_urls"] == ("shop", 2, 0, 0)


def test_earlier_products_stay_until_a_newer_row_replaces_them(spark, data_dir, tmp_path):
    folder, earlier = os.path.join(data_dir, "sf0.001"), str(tmp_path / "earlier")
    now = jobs.latest_product_per_url(spark, folder)
    one = now.limit(1).collect()[0]
    made_up = [("m", "gone", "20000101-000000", "p", 1, "n", 1, 1), (one.marketplace, one.url, "20000101-000000", "p", 1, "old", 1, 1)]
    spark.createDataFrame(made_up, now.schema).write.parquet(earlier)
    merged = {tuple(r) for r in jobs.latest_product_per_url(spark, folder, earlier).collect()}
    assert merged == {tuple(r) for r in now.collect()} | {made_up[0]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalogue_runs_give_exactly_the_rows_of_plain_python(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    captures, entries = tables.captures(spark, path), tables.queue_entries(spark, path)
    for got, want in ((catalog.pasarnusa_catalog(captures, entries, tables.category_pages(spark, path)), brute_crawls.pasarnusa_queue_run(path)),
                      (catalog.belanjaku_catalog(captures, entries), brute_crawls.belanjaku_queue_run(path))):
        assert compare.diff(compare.spark_rows(got), [list(r) for r in want]) == ""


def test_a_broken_refetch_hides_no_product(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    captures, entries = tables.captures(spark, path), tables.queue_entries(spark, path)
    cut = F.when(F.col("stage") == "products", F.expr("substr(body, 1, length(body) div 2)")).otherwise(F.col("body"))
    again = captures.where((F.col("stage") == "products") & (F.col("status") == 200)).withColumns(
        {"body": cut, "seq": F.col("seq") + 10**12, "page_key": -F.col("page_key")})
    both = captures.unionByName(again)
    assert catalog.belanjaku_catalog(both, entries).count() == len(brute_crawls.belanjaku_queue_run(path))
    urls = {r.url for r in catalog.pasarnusa_catalog(both, entries, tables.category_pages(spark, path)).select("url").collect()}
    assert urls == {r[1 + brute.PRODUCT_FIELDS.index("url")] for r in brute_crawls.pasarnusa_queue_run(path)}


def test_doubly_linked_trees_end_and_null_keys_are_no_dangling_ids(spark):
    nodes = {"none": None} | {f"n{i}": {"child": [{"id": f"n{i + 1}"}, {"id": f"n{i + 1}"}]} for i in range(40)} | {
        "n40": {"child": [{"id": "none"}, {"id": "lost"}], "url": {}}}
    roots = {"$ROOT_QUERY.categoryAllList({})": {"categories": [{"id": "n0"}]}}
    loop = {"none": None, "n0": {"child": [{"id": "n1"}]}, "n1": {"child": [{"id": "n0"}, {"id": "none"}, {"id": "lost"}], "url": {}}}
    pages = spark.createDataFrame([(1, state_page(roots | nodes)), (2, state_page(roots | loop))], "page_key long, page string")
    got = {tuple(r) for r in categories.tree_anomalies(categories.category_state(pages)).collect()}
    assert got == {(1, "shared", f"n{i}") for i in range(1, 41)} | {(1, "dangling", "lost"), (2, "dangling", "lost"), (2, "cycle", "n0")}


def offer_pages(spark, mine, theirs):
    """Captured listings of made-up names; ids are places in the lists, and prices too."""
    state = {"$ROOT_QUERY.searchProduct": {"products": [{"id": f"e{i}"} for i in range(len(mine))]},
             **{f"e{i}": {"url": f"u{i}", "name": " ".join(n), "price": f"Rp{i + 1}"} for i, n in enumerate(mine)}}
    listing = {"data": {"products": [{"formattedId": f"m{i}", "itemSku": "s", "name": " ".join(n), "price": {"minPrice": i // 3}}
                                     for i, n in enumerate(theirs)]}}
    return captures_df(spark, [capture(1, state_page(state), stage="discovery"),
                               capture(2, listing, marketplace="belanjaku", stage="discovery")])


def test_names_are_compared_in_pairs_only_if_long_and_once(spark):
    random_ = random.Random(8)
    names = [sorted(random_.sample([f"w{i:02}" for i in range(n + 3)], n)) for n in [3, 4, 5, 6, 7, 8, 12, 20, 30] for _ in range(12)]
    mine, theirs = names[::2], names[1::2]
    groups = market._meeting_words(spark.createDataFrame([(list(n),) for n in {*map(tuple, names)}], "words array<string>")).where("ids is not null")
    other = groups.select("meeting", F.col("words").alias("other"), F.col("earlier").alias("other_earlier"))
    met = groups.join(other, "meeting").where("earlier & other_earlier = 0").groupBy("words", "other").count()
    assert met.where("size(words) > 8").count() > 500 and met.where("count > 1").isEmpty()
    assert groups.where("size(words) < 6").isEmpty()

    wanted = {}
    for i, a in enumerate(mine):
        like = [(-len({*a} & {*b}) / len({*a} | {*b}), k // 3, f"m{k}") for k, b in enumerate(theirs)]
        if min(like)[0] <= -0.6:
            wanted[f"u{i}"] = min(like)
    found = market.match_offers(offer_pages(spark, mine, theirs)).collect()
    assert {r.url: (-r.similarity, r.other_price, r.other_id) for r in found} == wanted and len(wanted) > 40


def test_known_listings_are_not_read_again(spark):
    caps = offer_pages(spark, [["red", "pan"], ["big", "red", "pot"]], [["pan", "red"], ["blue", "cup"]])
    found = market.match_offers(caps.limit(0), market.listed_products(caps)).collect()
    assert found == market.match_offers(caps).collect() and [r.url for r in found] == ["u0"]
