"""Hand-written cases for the operators' rules on odd input.

The pages, documents and queue entries below, including the cut-off and malformed ones,
are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from catalog_spark.functions.columns import canonical_get, decode_entry, price_text
from catalog_spark.operators import bands as B
from catalog_spark.operators import categories as C
from catalog_spark.operators import frontier as FR
from catalog_spark.operators import layout as L
from catalog_spark.operators import listings as LS
from catalog_spark.operators import lookups as LK
from catalog_spark.operators import pagestate as PS
from catalog_spark.operators import summary as S
from catalog_spark.sources import queue as Q
from tests.rows import capture, captures_df, state_page


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_queue_entries_decode_both_shapes(spark):
    df = one_col(spark, ['{"url": "u"}', "u\n", "  u \r\n", '{"category_slug": "s"}', "   ", '{"x": 1}',
                         '{"url": "a\\"b"}', "{not json", ""])
    got = [r[0] for r in df.select(decode_entry("v")).collect()]
    assert got == ["u", "u", "u", "s", None, None, 'a"b', "{not json", None]


def test_first_entry_per_url_keeps_decorated_urls_apart(spark):
    df = spark.createDataFrame([(1, "q", "r", "u"), (2, "q", "r", "u?src=ad"), (3, "q", "r", "u")],
                               "seq bigint, queue string, run_id string, url string")
    once = Q.dedupe_first(df, ["queue", "run_id", "url"])
    assert sorted((r.url, r.seq) for r in once.collect()) == [("u", 1), ("u?src=ad", 2)]
    twice = Q.dedupe_first(once, ["queue", "run_id", "url"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_page_state_cut_and_rejects(spark):
    good = state_page('{"a": {"x": 1}, "b": null, "c": [1, "t"], "d": {"e": {}}}')
    inside = state_page('{"a": {"t": "x}};y"}}')
    pages = spark.createDataFrame([(1, good), (2, "<html>no state</html>"), (3, inside), (4, None)],
                                  "page_key bigint, page string")
    rows = sorted(PS.extract_page_state(pages).collect())
    assert [(r.page_key, r.pos, r.key, json.loads(r.value)) for r in rows] == [
        (1, 1, "a", {"x": 1}), (1, 2, "b", None), (1, 3, "c", [1, "t"]), (1, 4, "d", {"e": {}})]
    rej = {r.page_key: r.reason for r in PS.page_state_rejects(pages).collect()}
    assert rej == {2: "no_state", 3: "invalid_state", 4: "no_body"}


def _tree_pages(spark, states):
    pages = spark.createDataFrame([(i, state_page(s)) for i, s in enumerate(states, 1)],
                                  "page_key bigint, page string")
    return C.category_state(pages)


P = "https://www.pasarnusa.example/p/"
ROOTS = "$ROOT_QUERY.categoryAllList({})"


def test_leaves_depth_first_and_empty_children(spark):
    state = {ROOTS: {"categories": [{"id": "c1"}, {"id": "c4"}]},
             "c1": {"url": P + "dapur", "child": [{"id": "c3"}, {"id": "c2"}]},
             "c2": {"url": P + "dapur/panci"}, "c3": {"url": P + "dapur/pisau"},
             "c4": {"url": P + "kosong", "child": []}}
    got = [(r.ord, r.depth, r.category_slug) for r in C.leaf_categories(_tree_pages(spark, [state])).orderBy("ord").collect()]
    assert got == [(1, 1, "dapur/pisau"), (2, 1, "dapur/panci")]


def test_shared_cycle_dangling_and_null_children(spark):
    state = {ROOTS: {"categories": [{"id": "a"}, {"id": "b"}]},
             "a": {"url": P + "a", "child": [{"id": "s"}, {"id": "ghost"}, {"id": "z"}]},
             "b": {"url": P + "b", "child": [{"id": "s"}, {"id": "loop"}]},
             "loop": {"url": P + "loop", "child": [{"id": "b"}]},
             "s": {"url": P + "shared"}, "z": {"url": P + "z", "child": None},
             "e": {"url": P + "e", "child": []}}
    st = _tree_pages(spark, [state])
    leaves = [r.category_slug for r in C.leaf_categories(st).orderBy("ord").collect()]
    assert leaves == ["shared", "shared"]
    found = {(r.kind, r.node_id) for r in C.tree_anomalies(st).collect()}
    assert found == {("shared", "s"), ("dangling", "ghost"), ("cycle", "b")}


def test_category_links_inside_container_only(spark):
    html = ('<div class="categories">\n  <a class="x category__name-level-4" href="/c4/panci/PA-1">Panci</a>\n'
            '  <a class="category__name-level-3" href="/c3/dapur/DA-1">Dapur</a>\n</div>\n'
            '<a class="category__name-level-4" href="/c4/luar/LU-1">Luar</a>'
            '<div class="categories"><ul><li><a class="category__name-level-4" href="x/y">Y</a>'
            '<li><a class="category__name-level-4">no href</a>')
    pages = spark.createDataFrame([(1, "r", "belanjaku", "https://www.belanjaku.example/c1/grup/G-1", 200, html, None)],
                                  "page_key bigint, run_id string, marketplace string, url string, status int, "
                                  "html string, fetched_at timestamp")
    got = [(r.pos, r.url) for r in C.category_links(pages).orderBy("pos").collect()]
    assert got == [(1, "https://www.belanjaku.example/c4/panci/PA-1"),
                   (2, "https://www.belanjaku.example/c1/grup/x/y")]


def test_band_decoding_of_open_and_zero_bounds(spark):
    urls = [("pasarnusa", P + "dapur?page=1&pmin=0&pmax=0"),
            ("pasarnusa", P + "dapur?page=2&pmin=10000000&pmax=0"),
            ("pasarnusa", P + "dapur?page=3&pmin=10000000&pmax="),
            ("pasarnusa", P + "dapur/panci?pmax=5"),
            ("belanjaku", "https://www.belanjaku.example/backend/search/products?category=A%2DB+c&minPrice=1&maxPrice=x&page=1&start=0")]
    df = spark.createDataFrame(urls, "marketplace string, url string").select(*LS.band_of_url())
    assert [tuple(r) for r in df.collect()] == [
        ("dapur", 0, 0, 1), ("dapur", 10000000, None, 2), ("dapur", 10000000, None, 3),
        ("dapur/panci", 0, 5, 0), ("A-B c", 1, None, 1)]


def test_render_then_decode_is_identity(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=25, deadline=None)
    @given(st.lists(st.tuples(st.sampled_from(["pasarnusa", "belanjaku"]), st.integers(0, 10**9),
                              st.one_of(st.none(), st.integers(1, 10**9)), st.integers(1, 100)),
                    min_size=1, max_size=20))
    def check(bands):
        df = spark.createDataFrame([(m, "cat-1", lo, hi, p) for m, lo, hi, p in bands],
                                   "marketplace string, category string, lo bigint, hi bigint, page int")
        url = B.listing_url(F.col("marketplace"), F.col("category"), F.col("lo"), F.col("hi"), F.col("page"))
        back = df.select("marketplace", url.alias("url")).select(*LS.band_of_url())
        want = [("cat-1", lo, None if (hi == 0 and lo > 0) else hi, p) for _, lo, hi, p in bands]
        assert [tuple(r) for r in back.collect()] == want

    check()


def test_split_step(spark):
    df = spark.createDataFrame(
        [("r", "pasarnusa", "c", 0, 10_000_000, 6000), ("r", "pasarnusa", "d", 0, 10_000_000, 6001),
         ("r", "pasarnusa", "e", 5, 5, 7000), ("r", "belanjaku", "f", 10_000_000, None, 801)],
        "run_id string, marketplace string, category string, lo bigint, hi bigint, n bigint")
    got = sorted((r.category, r.lo, r.hi, r.action) for r in B.split_price_bands(df).collect())
    assert got == [("c", 0, 10_000_000, "accept"), ("d", 0, 5_000_000, "split"),
                   ("d", 5_000_001, 10_000_000, "split"), ("e", 5, 5, "overflow"),
                   ("f", 10_000_000, None, "overflow")]


def test_paging_limits(spark):
    df = spark.createDataFrame([("pasarnusa", "c", 0, 1, n, -(-n // 60)) for n in (0, 60, 61, 7000)],
                               "marketplace string, category string, lo bigint, hi bigint, n bigint, page_count bigint")
    got = {r.n: r["count"] for r in B.paginate(df).groupBy("n").count().collect()}
    assert got == {60: 1, 61: 2, 7000: 100}


def _items(spark, prices, marketplace="pasarnusa"):
    return spark.createDataFrame([(marketplace, "c", f"i{i}", p) for i, p in enumerate(prices)],
                                 "marketplace string, category string, item_id string, price bigint")


def test_open_band_doubling(spark):
    got = sorted(tuple(r) for r in B.extend_open_band(_items(spark, [10, 15, 25, 50]), max_price=10,
                                                      caps={"pasarnusa": 2}).collect())
    assert got == [("pasarnusa", "c", 10, 19, 2), ("pasarnusa", "c", 20, None, 2)]


def test_planned_bands_cover_items_and_fit(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=20, deadline=None)
    @given(st.lists(st.integers(0, 1000), min_size=1, max_size=60), st.integers(1, 8))
    def check(prices, cap):
        bands = [tuple(r) for r in B.plan_price_bands(_items(spark, prices), max_price=1000,
                                                       caps={"pasarnusa": cap}).collect()]
        for p in prices:
            assert sum(1 for b in bands if b[2] <= p <= b[3]) == 1
        for _, _, lo, hi, n, over in bands:
            assert n == sum(1 for p in prices if lo <= p <= hi)
            assert (n <= cap or lo == hi) and over == (n > cap)

    check()


def test_product_keys(spark):
    h = "https://www.pasarnusa.example/"
    df = one_col(spark, [h + "a/b?x=1", h + "a/b#c", h + "a", "https://other.example/a/b", h + "a/b/c"], "url string")
    got = [(r.shop_domain, r.product_key) for r in LK.product_keys(df).collect()]
    assert got == [("a", "b"), ("a", "b#c"), (None, None), (None, None), ("a", "b")]


def test_batches_of_three_per_run(spark):
    keys = spark.createDataFrame([("r", s, "shop", f"p{s}") for s in range(7)] + [("q", 1, "s", "x")],
                                 "run_id string, seq bigint, shop_domain string, product_key string")
    got = sorted((r.run_id, r.batch_id, r.n, r.first_seq) for r in LK.batch_lookups(keys).collect())
    assert got == [("q", 1, 1, 1), ("r", 1, 3, 0), ("r", 2, 3, 3), ("r", 3, 1, 6)]
    body = json.loads([r.body for r in LK.batch_lookups(keys).collect() if r.run_id == "r" and r.batch_id == 3][0])
    assert body[0]["variables"]["productKey"] == "p6"


LAYOUT = {"data": {"pdpGetLayout": {
    "basicInfo": {"shopName": "Toko Satu", "weight": 2, "weightUnit": "KILOGRAM",
                  "url": "https://www.pasarnusa.example/toko-satu/panci",
                  "category": {"breadcrumbURL": "https://www.pasarnusa.example/p/dapur/panci",
                               "detail": [{"name": "Dapur"}, {"name": "Panci"}]},
                  "txStats": {"countSold": "7"}, "stats": {"countView": None, "rating": 4.5}},
    "components": [
        {"name": "product_detail", "data": [{"content": [{"title": "Deskripsi", "subtitle": "Baja"}]}]},
        {"name": "new_variant_options", "data": [{
            "variants": [{"name": "Warna", "option": [{"productVariantOptionID": "1", "value": "Merah"}]},
                         {"name": "Ukuran", "option": [{"productVariantOptionID": "12", "value": "M"}]}],
            "children": [{"productName": "Panci Merah M", "price": 90000, "slashPriceFmt": "Rp120.000",
                          "optionID": [12, 1, 99], "productURL": "https://www.pasarnusa.example/toko-satu/panci-m",
                          "picture": {"urlOriginal": "m.jpg"}, "stock": {"stock": "5"}}]}]}]}}}


def _single(url="https://www.pasarnusa.example/s/p", **extra):
    comps = [{"name": "product_content", "data": [{"name": "first", "price": {"value": "10", "slashPriceFmt": "Rp12"},
                                                   "stock": {"value": 3}}]},
             {"name": "product_content", "data": [{"name": "second"}]},
             {"name": "product_media", "data": [{"media": [{"type": "image", "urlOriginal": "a.jpg"},
                                                           {"type": "video", "urlOriginal": "v.mp4"}]}]}]
    return {"data": {"pdpGetLayout": {"basicInfo": {"url": url, **extra}, "components": comps}}}


def test_variant_row_of_layout(spark):
    docs = L.layout_documents(captures_df(spark, [capture(1, [LAYOUT])]))
    (r,) = L.layout_product_rows(docs).collect()
    assert (r.price, r.strike_price, r.stock, r.weight, r.shop_domain, r.category_breadcrumb) == (
        90000, 120000, 5, "2 KILOGRAM", "toko-satu", "dapur/panci")
    assert [(o.key, o.value) for o in r.options] == [("Warna", "Merah"), ("Ukuran", "M")]
    assert (r.image_urls, r.rating, r.sale_count, r.review_count, r.view_count, r.brand) == (
        ["m.jpg"], 4.5, 7, 0, None, None)
    assert r.description == "Baja"


def test_batch_with_broken_null_and_single_documents(spark):
    broken = {"data": {"pdpGetLayout": {"basicInfo": "not an object", "components": 5}}}
    null_layout = {"data": {"pdpGetLayout": None}}
    no_children = {"data": {"pdpGetLayout": {"basicInfo": {"url": "https://www.pasarnusa.example/s/q"},
                                             "components": [{"name": "new_variant_options", "data": [{}]}]}}}
    caps = captures_df(spark, [capture(1, [_single(), broken, _single("https://www.pasarnusa.example/s/r")]),
                               capture(2, _single()), capture(3, [null_layout, no_children]),
                               capture(4, '[{"data": {"pdpGetLayout": ')])
    docs = L.layout_documents(caps)
    rows = L.layout_product_rows(docs).collect()
    assert sorted((r.page_key, r.pos) for r in rows) == [(1, 1), (1, 3), (2, 1)]
    r = [x for x in rows if x.page_key == 2][0]
    assert (r.name, r.price, r.strike_price, r.stock, r.image_urls, r.description, r.options) == (
        "first", 10, 12, 3, ["a.jpg"], None, [])
    rej = {(x.page_key, x.pos) for x in L.layout_rejects(docs).collect()}
    assert rej == {(1, 2)}
    assert [x.page_key for x in LK.unbatch_rejects(caps).collect()] == [4]
    assert sorted((x.page_key, x.pos) for x in LK.unbatch_responses(caps).collect()) == [
        (1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (3, 2)]


def test_price_text_and_weights(spark):
    df = one_col(spark, ["Rp12.999.000", "Rp0", "", "Rp", None, "Rp1.000,50"])
    assert [r[0] for r in df.select(price_text("v")).collect()] == [12999000, 0, None, None, None, None]
    docs = L.layout_documents(captures_df(spark, [
        capture(i, _single(weight=2, weightUnit=u)) for i, u in enumerate(["KILOGRAM", "GRAM", "kilogram"], 1)]))
    got = sorted((r.page_key, r.weight_grams) for r in L.weight_grams(docs).collect())
    assert got == [(1, 2000), (2, 2), (3, 2)]


SUMMARY = {"data": {"name": "Kipas", "url": "/p/kipas/is--K-1", "weight": "1 kg", "stock": 3,
                    "brand": {"name": "no brand"}, "price": {"offered": 150000.9},
                    "options": [{"id": "K-1", "selected": True, "attributes": [{"name": "Warna", "value": "Putih"}]},
                                {"id": "K-2", "selected": False, "attributes": [{"name": "Warna", "value": "Hitam"}]}],
                    "categories": [{"name": "Rumah", "url": "/c1/rumah"}, {"name": "Kipas", "url": "/c2/kipas"}],
                    "merchant": {"name": "Toko Dua", "url": "/merchant/toko-dua/TD-1"},
                    "images": [{"full": "k.jpg"}], "review": {"count": 2}}}


def test_summary_row_options_and_siblings(spark):
    first = "https://www.belanjaku.example/backend/product-detail/products/K/_summary?defaultItemSku=K-1"
    second = "https://www.belanjaku.example/backend/product-detail/products/K-1/_summary"
    other = json.loads(json.dumps(SUMMARY))
    other["data"]["brand"]["name"] = "No Brand"
    other["data"]["price"]["offered"] = 0
    caps = captures_df(spark, [capture(1, SUMMARY, "belanjaku", url=first),
                               capture(2, other, "belanjaku", url=second)])
    rows = {r.page_key: r for r in S.summary_product_rows(caps).collect()}
    r = rows[1]
    assert (r.price, r.strike_price, r.brand, r.category_breadcrumb, r.shop_domain) == (
        150000, None, None, "/c2/kipas", "toko-dua/TD-1")
    assert (r.review_count, r.view_count, r.sale_count, r.rating, r.description) == (2, 0, 0, None, None)
    assert [(o.key, o.value) for o in r.options] == [("Warna", "Putih")]
    assert (rows[2].brand, rows[2].price) == ("No Brand", 0)
    sib = [(x.page_key, x.pos, x.url) for x in S.sibling_variant_requests(caps).collect()]
    assert sib == [(1, 2, "https://www.belanjaku.example/backend/product-detail/products/K-2/_summary")]


def test_outcomes(spark):
    caps = captures_df(spark, [capture(1, None, "pasarnusa", status=200), capture(2, None, "belanjaku", status=422),
                               capture(3, None, "pasarnusa", status=422), capture(4, None, "belanjaku", status=500),
                               capture(4, None, "belanjaku", status=500)])
    got = sorted((r.page_key, r.outcome) for r in FR.classify_responses(caps).collect())
    assert got == [(1, "ok"), (2, "empty"), (3, "error"), (4, "error")]


def test_canonical_get_urls(spark):
    df = one_col(spark, ["HTTPS://WWW.A.example/P?b=2&a=1#frag", "https://www.a.example/P?a=1&b=2",
                         "https://www.a.example/p?a=1&b=2"])
    got = [r[0] for r in df.select(canonical_get("v")).collect()]
    assert got[0] == got[1] != got[2]


def test_listing_counts_from_html_and_json(spark):
    html = ('<div class="x css-7qk2rd"><div><div><div><strong>1 - 60</strong><strong>121</strong>'
            '</div></div></div></div><script>var s="<div class=\\"css-7qk2rd\\"><strong>9</strong>"</script>')
    empty = '<div class="css-7qk2rd"><div><p>Oops</p></div></div><strong>5</strong>'
    caps = captures_df(spark, [
        capture(1, html, "pasarnusa", "discovery", url=P + "c?page=1&pmin=0&pmax=1"),
        capture(2, empty, "pasarnusa", "discovery", url=P + "c?page=1&pmin=0&pmax=2"),
        capture(3, {"data": {"paging": {"total_item": "81", "total_page": 3}}}, "belanjaku", "discovery"),
        capture(4, "cut {", "belanjaku", "discovery"),
        capture(5, None, "belanjaku", "discovery", status=422)])
    got = sorted(tuple(r) for r in LS.listing_counts(caps).collect())
    assert got == [(1, 121, 3), (2, 0, 0), (3, 81, 3), (5, 0, 0)]


def test_inventory_helpers(spark):
    from catalog_spark.operators import reports as R

    df = spark.createDataFrame([(3, "u", "c"), (1, "u", "a"), (2, "v", "b"), (4, "u?src=ad", "d")],
                               "seq bigint, url string, tag string")
    assert sorted(tuple(r) for r in FR.dedupe_urls(df).collect()) == [(1, "u", "a"), (2, "v", "b"), (4, "u?src=ad", "d")]
    assert [r.seq for r in R.sample_tail(df).collect()] == [4, 3]
    cats = spark.createDataFrame([(P + "dapur/panci",), ("https://www.belanjaku.example/c4/x/AB-1?src=nav",)], "url string")
    assert [r.category for r in C.category_keys(cats.limit(1), "pasarnusa").collect()] == ["dapur/panci"]
    assert [r.category for r in C.category_keys(cats, "belanjaku").collect()][1] == "AB-1?src=nav"
    w = spark.createDataFrame([(2, "KILOGRAM"), (2, "kilogram")], "w bigint, u string")
    assert [r.weight_grams for r in L.normalize_weights(w, "w", "u").collect()] == [2000, 2]
    docs = L.layout_documents(captures_df(spark, [capture(1, [LAYOUT])]))
    (c,) = L.select_components(docs).collect()
    assert c.detail.content[0].subtitle == "Baja" and c.content is None and len(c.variants.children) == 1


def test_one_bad_element_does_not_hide_its_batch(spark):
    caps = captures_df(spark, [capture(1, '[' + json.dumps(_single()) + ', 5, ' + json.dumps(_single()) + ']')])
    rows = L.layout_product_rows(L.layout_documents(caps)).collect()
    assert sorted(r.pos for r in rows) == [1, 3]


def test_state_with_repeated_inner_keys_still_lists_members(spark):
    page = state_page('{"a": {"x": 1, "x": 2}, "b": "text", "c": 12, "d": {"y": {}}}')
    pages = spark.createDataFrame([(1, page)], "page_key bigint, page string")
    got = [(r.pos, r.key, r.value) for r in PS.extract_page_state(pages).orderBy("pos").collect()]
    assert [(p, k) for p, k, _ in got] == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    assert [json.loads(v) for _, _, v in got][1:] == ["text", 12, {"y": {}}]


def test_deep_category_chain(spark):
    depth = 110
    state = {ROOTS: {"categories": [{"id": "n0"}]}}
    for i in range(depth):
        state[f"n{i}"] = {"url": P + f"c{i}", "child": [{"id": f"n{i + 1}"}]}
    state[f"n{depth}"] = {"url": P + "bottom"}
    got = [(r.depth, r.category_slug) for r in C.leaf_categories(_tree_pages(spark, [state])).collect()]
    assert got == [(depth, "bottom")]
