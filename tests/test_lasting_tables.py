"""Jobs that keep tables between calls, against plain Python over the same rows.

Shops, products and captures that are built here are made up for the tests.
"""

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from catalog_spark import jobs
from catalog_spark.operators.lookups import BATCH_SIZE
from catalog_spark.plans import discovery, fetches, product_table
from catalog_spark.session import lasting_dir
from catalog_spark.sources import feed_files, stage, tables
from catalog_spark.streaming import lookups
from tests import brute, compare
from tests.rows import capture, captures_df, queue_df


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def same(df, want):
    assert compare.diff(compare.spark_rows(df), [list(r) for r in want]) == ""


# Product table -----------------------------------------------------------------------------

def plain_run_products(folder):
    runs = {r["page_key"]: r["run_id"] for r in brute.captures(folder)}
    documents = {(r["page_key"], i): (lay.get("basicInfo") or {}).get("url") for r, i, lay in brute.layouts(folder)}
    groups = defaultdict(list)
    for (seq, page_key, pos, _), row in brute.ordered_products(folder):
        if row["url"] is not None:
            own = row["url"] if row["marketplace"] == brute.BL else documents[page_key, pos] or (page_key, pos)
            groups[runs[page_key], row["marketplace"], own].append(((seq, pos, page_key), row))
    return [(run, *(row[f] for f in brute.PRODUCT_FIELDS)) for (run, _, _), rows in groups.items()
            for order, row in rows if order == max(o for o, _ in rows)]


def test_product_table_holds_the_latest_readable_rows_of_every_run(spark, folder, tmp_path):
    path, want = str(tmp_path / "products"), plain_run_products(folder)
    same(jobs.build_product_table(spark, folder, path), want)
    some = min(r[0] for r in want)
    captures = tables.captures(spark, folder).where(F.col("run_id") == some)
    product_table.store_runs(product_table.run_products(captures), path)  # one run again
    same(product_table.read_products(spark, path), want)
    loads = {(r.run_id, r.marketplace): r.n_rows for r in spark.read.parquet(f"{path}-loads").collect()}
    assert loads == Counter((r[0], r[1 + brute.PRODUCT_FIELDS.index("marketplace")]) for r in want)


# Fetch plans -------------------------------------------------------------------------------

def plain_fetches(folder):
    entries, captures = brute.rows(folder, "queue_entries"), brute.captures(folder)
    start, queued, seen = {}, defaultdict(list), defaultdict(set)
    for rows, time in ((entries, "pushed_at"), (captures, "fetched_at")):
        for r in rows:
            start[r["run_id"]] = min(start.get(r["run_id"], r[time]), r[time])
    for r in entries:
        mp = next((m for m in (brute.PN, brute.BL) if r["queue"] == f"{m}_products:start_urls"), None)
        url = brute.decode(r["value"], ("url",)) if mp else None
        key = url and (brute.canonical(url) if mp == brute.BL else brute.keys_of(url))
        if key and None not in (key if mp == brute.PN else ()):
            queued[r["run_id"]].append((r["seq"], mp, key, url))
    for r in captures:
        if r["method"] == "GET":
            seen[r["run_id"]].add((brute.BL, brute.canonical(r["url"])))
        else:
            for one in json.loads(r["request_body"] or "[]"):
                seen[r["run_id"]].add((brute.PN, (one["variables"]["shopDomain"], one["variables"]["productKey"])))
    known, out = set(), []
    for run in sorted(start, key=lambda run: (start[run], run)):
        for seq, mp, key, url in sorted(queued[run]):
            if (mp, key) not in known:
                known.add((mp, key))
                out.append((seq, run, mp, url))
        known |= seen[run]
    return out, sorted(start, key=lambda run: (start[run], run))


def test_no_run_fetches_what_an_earlier_one_asked_for(spark, folder, tmp_path):
    want, runs = plain_fetches(folder)
    entries, captures = tables.queue_entries(spark, folder), tables.captures(spark, folder)
    issued = str(tmp_path / "issued")
    for _ in range(2):
        same(fetches.plan_new_fetches(entries, captures, issued), want)
    stored = spark.read.parquet(issued).count()
    assert stored == spark.read.parquet(issued).select("marketplace", "key").distinct().count()
    shared = str(tmp_path / "shared")  # run after run, each with its own rows only
    for run in runs[:3]:
        own = (F.col("run_id") == run)
        same(fetches.plan_new_fetches(entries.where(own), captures.where(own), shared), [r for r in want if r[1] == run])


# Unfinished crawls -------------------------------------------------------------------------

def plain_next_requests(folder, keep):
    counts = {k: (n, pages) for k, n, pages in brute.listing_counts(folder) if n is not None and pages is not None}
    pages = {}
    for r in brute.captures(folder):
        usable = r["page_key"] in counts and (r["marketplace"] == brute.BL or brute.state_of(r["body"]) is not None)
        if r["stage"] == "discovery" and keep(r["page_key"]) and usable:
            key = (r["run_id"], r["marketplace"], *brute.band(r["marketplace"], r["url"]))
            pages[key] = max(pages.get(key, (-1, None)), (r["seq"], counts[r["page_key"]]))
    out = set()
    for r in brute.rows(folder, "queue_entries"):
        mp = r["queue"].split("_")[0]
        category = brute.decode(r["value"], ("category_slug", "url")) if r["queue"].endswith("discovery:start_urls") else None
        if category is None:
            continue
        category = category.split("/")[-1] if mp == brute.BL else category
        todo = [(0, brute.M), (brute.M, None)]
        while todo:
            lo, hi = todo.pop()
            first = pages.get((r["run_id"], mp, category, lo, hi, 1))
            n, last = first[1] if first else (0, 1)
            if n > brute.CAP[mp] and hi is not None and lo < hi:
                todo += [(lo, (lo + hi) // 2), ((lo + hi) // 2 + 1, hi)]
                continue
            if n > brute.CAP[mp] and hi is None and mp == brute.BL:
                todo.append((2 * lo, None))
            out |= {(r["run_id"], mp, category, lo, hi, p, brute.listing_url(mp, category, lo, hi, p))
                    for p in range(1, min(last, brute.PAGE_CAP[mp]) + 1) if (r["run_id"], mp, category, lo, hi, p) not in pages}
    return out


@pytest.mark.parametrize("kept", [1, 2])
def test_next_requests_match_a_plain_walk(spark, folder, kept):
    captures = tables.captures(spark, folder).where(F.col("page_key") % 2 < kept)  # half of the crawl is still to do
    same(discovery.next_requests(captures, tables.queue_entries(spark, folder)), plain_next_requests(folder, lambda key: key % 2 < kept))


def test_fetching_the_next_requests_ends_the_crawl(spark):
    prices = [i * 9000 for i in range(1000)] + [30_000_000] * 30
    entries = queue_df(spark, [(1, "belanjaku_discovery:start_urls", "r1", "https://www.belanjaku.example/c4/x/AB")])
    fetched, rounds = [capture(0, None, marketplace="belanjaku", stage="discovery", status=500, url="none")], 0
    while True:
        due = discovery.next_requests(captures_df(spark, fetched), entries).collect()
        if not due:
            break
        rounds += 1
        for r in due:
            n = sum(r.lo <= p and (r.hi is None or p <= r.hi) for p in prices)
            body = {"data": {"paging": {"total_item": n, "total_page": -(-n // 40)}, "products": []}}
            fetched.append(capture(len(fetched), body, marketplace="belanjaku", stage="discovery", url=r.url))
    urls = [c[6] for c in fetched[1:]]
    assert rounds == 3 and len(urls) == len(set(urls))
    # the whole range gives way to its halves: 556 items on 14 pages and 444 on 12; the open band has one page
    assert len(urls) == 1 + 14 + 12 + 1


def test_extending_a_run_twice_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "stages")
    rows = spark.createDataFrame([("s", "r1", 1, "a"), ("s", "r1", 2, "a"), ("s", "r2", 1, "a")], "stage string, run_id string, seq long, value string")
    more = spark.createDataFrame([("s", "r1", 7, "a"), ("s", "r1", 8, "b")], rows.schema)
    for df in (rows, more, more, rows):
        stage.extend_stage(df, path)
    same(stage.read_stage(spark, path), [("s", "r1", 1, "a"), ("s", "r2", 1, "a"), ("s", "r1", 8, "b")])


def test_discovered_urls_are_the_stored_input_of_the_products_stage(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    walks = {m: getattr(jobs, f"{m}_discovery")(spark, folder) for m in ("pasarnusa", "belanjaku")}
    leaves = jobs.pasarnusa_category_leaves(spark, folder, "new")
    seeds = jobs.load_category_seeds(spark, folder, "seeded")
    stored = stage.read_stage(spark, lasting_dir(spark, folder, "stage-inputs"))
    for market, walk in walks.items():
        same(stored.where(F.col("stage") == f"{market}_products").drop("stage"), [(r.run_id, r.seq, r.url) for r in walk.collect()])
    slugs = [r.category_slug for r in leaves.orderBy("page_key", "ord").collect() if r.category_slug is not None]
    assert [r.value for r in stored.where("run_id = 'new'").orderBy("seq").collect()] == slugs
    same(stored.where("run_id = 'seeded'").select("stage", "value"), [("belanjaku_discovery", r.url) for r in seeds.collect()])
    errors = jobs.classify_responses(spark, folder).where("outcome = 'error'").count()
    assert spark.read.parquet(lasting_dir(spark, folder, "capture-rejects")).count() == errors > 0


# Feed files --------------------------------------------------------------------------------

def test_feed_files_are_imported_once(spark, tmp_path):
    good = json.dumps({"url": "u", "price": "12", "options": {"key": "k", "value": "v"}})
    files = {"feeds/a_products/20260701-000000/0 +.jl": [good, "", '{"price": 5, "options": []}', "{cut", good],
             "feeds/b_products/20260701-000000/0.jl": ["[]", "  "], "feeds/b_products/20260701-000000/1.jl": [good] * 3000}
    want = [(list(files)[0], 5, 3, 2, 2, 3, 29), (list(files)[1], 2, 0, 2, 0, 0, 0), (list(files)[2], 3000, 3000, 0, 3000, 3000, 36000)]
    root, out = tmp_path / "disk", str(tmp_path / "out")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # the last file is read in blocks
    try:
        for n in (2, 2, 3):
            for name, lines in list(files.items())[:n]:
                if not (root / name).exists():
                    (root / name).parent.mkdir(parents=True, exist_ok=True)
                    (root / name).write_text("".join(f"{line}\n" for line in lines))
            same(feed_files.import_feed_files(spark, str(root), out), want[:n])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    products = spark.read.parquet(f"{out}/products")
    assert products.count() == 3003
    assert sorted(r.line_no for r in products.where(F.col("path") == want[2][0]).collect()) == list(range(1, 3001))
    same(spark.read.parquet(f"{out}/rejects").select("path", "line_no", "reason"),
         [(want[0][0], 2, "blank"), (want[0][0], 4, "invalid"), (want[1][0], 1, "invalid"), (want[1][0], 2, "blank")])


def test_an_empty_folder_imports_nothing(spark, tmp_path):
    (tmp_path / "disk").mkdir()
    assert feed_files.import_feed_files(spark, str(tmp_path / "disk"), str(tmp_path / "out")).count() == 0


# Lookups from a stream ---------------------------------------------------------------------

def test_lookups_wait_for_more_entries_and_survive_a_restart(spark, tmp_path):
    source, out = str(tmp_path / "entries"), str(tmp_path / "out")
    rows = [(i, "pasarnusa_products:start_urls", f"r{i % 3 // 2}", f"https://www.pasarnusa.example/shop/p{i}") for i in range(40)]
    rows[5] = (5, "pasarnusa_products:start_urls", "r1", "https://www.pasarnusa.example/shop")
    for lo, hi in ((0, 7), (7, 8), (8, 25)):
        queue_df(spark, rows[lo:hi]).coalesce(1).write.mode("append").parquet(source)
    lookups.stream_lookup_batches(spark, source, out, dry=0, max_files=1)
    first = {r.seq: r for r in spark.read.parquet(f"{out}/lookups").collect()}
    assert set(first) == set(range(25)) - {5} and sum(r.n < BATCH_SIZE for r in first.values()) < 2 * BATCH_SIZE
    queue_df(spark, rows[25:]).write.mode("append").parquet(source)
    for _ in range(2):
        got = lookups.stream_lookup_batches(spark, source, out, dry=0).collect()
        assert sorted(r.seq for r in got) == [i for i in range(40) if i != 5]
    sizes = Counter(r.request_id for r in got)
    assert all(r.n == sizes[r.request_id] <= BATCH_SIZE and r.run_id == rows[r.seq][2] for r in got)
    assert all(first[r.seq].request_id == r.request_id for r in got if r.seq in first)
    bodies = {r.request_id: [x["variables"]["productKey"] for x in json.loads(r.body)] for r in spark.read.parquet(f"{out}/requests").collect()}
    assert {p for keys in bodies.values() for p in keys} == {f"p{i}" for i in range(40) if i != 5} and bodies.keys() == sizes.keys()
