"""Stage tables, feeds and streams: round trips, reruns and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from catalog_spark import jobs
from catalog_spark.schemas import PRODUCT_COLUMNS
from catalog_spark.sources import feeds as FD
from catalog_spark.sources import queue as Q
from catalog_spark.sources import stage as ST
from catalog_spark.streaming import streams as SS
from tests import brute, compare
from tests.rows import queue_df


def test_stage_rewrite_replaces_only_its_run(spark):
    path = tempfile.mkdtemp(prefix="stage-")
    entries = queue_df(spark, [(1, "a_discovery:start_urls", "r1", "x"), (2, "a_discovery:start_urls", "r2", "y"),
                               (3, "b_products:start_urls", "r1", '{"url": "u"}'), (4, "a_discovery:start_urls", "r1", " ")])
    rows = ST.stage_rows(Q.decode_queue_entries(entries))
    ST.write_stage(rows, path)
    ST.write_stage(rows.where(F.col("run_id") == "r1"), path)
    ST.write_stage(rows.where(F.col("run_id") == "r1"), path)
    got = sorted(tuple(r) for r in ST.read_stage(spark, path).collect())
    assert got == [("a_discovery", "r1", 1, "x"), ("a_discovery", "r2", 2, "y"), ("b_products", "r1", 3, "u")]


def test_feed_round_trip_keeps_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    back = jobs.export_product_feed(spark, folder)
    want = FD.parse_feed_lines(jobs.T.feed_lines(spark, folder)).select(*PRODUCT_COLUMNS)
    assert compare.diff(compare.spark_rows(back), compare.spark_rows(want)) == ""


def test_feed_export_writes_requested_shards(spark, data_dir):
    rows = FD.parse_feed_lines(jobs.T.feed_lines(spark, os.path.join(data_dir, "sf0.001")))
    root = tempfile.mkdtemp(prefix="feeds-")
    paths = FD.export_product_feeds(rows, root, "20270101-000000", 3, ["pasarnusa", "belanjaku"])
    for p in paths:
        assert p.endswith("_products/20270101-000000")
        parts = [f for f in os.listdir(p) if f.startswith("part-")]
        assert len(parts) == 3


def test_product_table_rerun_replaces_its_stamp(spark, data_dir):
    rows = FD.parse_feed_lines(jobs.T.feed_lines(spark, os.path.join(data_dir, "sf0.001")))
    path = tempfile.mkdtemp(prefix="products-")
    FD.append_products(rows, path)
    first = spark.read.parquet(path).count()
    one_stamp = rows.where(FD.feed_stamp(F.col("path")) == rows.select(FD.feed_stamp(F.col("path"))).first()[0])
    FD.append_products(one_stamp, path)
    assert spark.read.parquet(path).count() == first == rows.count()


def test_latest_rows_merge_keeps_newer(spark):
    cols = "marketplace string, url string, stamp string, path string, line_no bigint, name string, price bigint, stock bigint"
    current = spark.createDataFrame([("m", "u", "20260102-000000", "p2", 1, "new", 2, 2),
                                     ("m", "v", "20260101-000000", "p1", 1, "old", 1, 1)], cols)
    incoming = spark.createDataFrame([("m", "u", "20260101-000000", "p1", 9, "older", 0, 0),
                                      ("m", "v", "20260103-000000", "p3", 1, "newer", 3, 3)], cols)
    got = {r.url: r.name for r in FD.merge_current(current, incoming).collect()}
    assert got == {"u": "new", "v": "newer"}


def _split_table(src, dest, parts):
    table = pq.read_table(src)
    n = table.num_rows
    step = -(-n // parts)
    os.makedirs(dest, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))


def test_stream_dedupe_survives_restart_and_new_files(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-")
    src, land = os.path.join(work, "all"), os.path.join(work, "landing")
    _split_table(os.path.join(folder, "queue_entries.parquet"), src, 4)
    os.makedirs(land)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    files = sorted(os.listdir(src))
    for f in files[:2]:
        os.link(os.path.join(src, f), os.path.join(land, f))
    schema = spark.read.parquet(src).schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(land)
        SS.run_append(SS.dedupe_urls_stream(stream), out, ckpt)

    run()
    run()
    for f in files[2:]:
        os.link(os.path.join(src, f), os.path.join(land, f))
    run()
    got = [tuple(r) for r in spark.read.parquet(out).select("queue", "url").collect()]
    assert len(got) == len(set(got))
    assert sorted(got) == sorted(brute.stream_dedupe_urls(folder))


def test_stream_outcomes_count_copies_once_across_batches(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    work = tempfile.mkdtemp(prefix="stream-")
    land = os.path.join(work, "landing")
    table = pq.read_table(os.path.join(folder, "captures.parquet")).drop(["body"])
    os.makedirs(land)
    half = table.num_rows // 2
    pq.write_table(table, os.path.join(land, "a.parquet"))
    pq.write_table(table.slice(0, half), os.path.join(land, "b.parquet"))
    schema = spark.read.parquet(land).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(land)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    SS.run_complete(SS.capture_outcomes_stream(stream), out, ckpt)
    got = compare.spark_rows(spark.read.parquet(out).select("run_id", "marketplace", "stage", "outcome", "n"))
    assert compare.diff(got, brute.stream_capture_outcomes(folder)) == ""


def test_stream_product_rows_equal_batch_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    streamed = jobs.stream_product_rows(spark, folder).select(*PRODUCT_COLUMNS)
    batch = jobs.union_products(spark, folder)
    assert compare.diff(compare.spark_rows(streamed), compare.spark_rows(batch)) == ""


def test_stage_hand_offs_and_run_publishing(spark, data_dir):
    from catalog_spark.plans import catalog as CAT
    from catalog_spark.plans import handoff as H

    folder = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="handoff-")
    leaves = jobs.pasarnusa_category_leaves(spark, folder)
    links = jobs.belanjaku_category_links(spark, folder)
    urls = jobs.pasarnusa_discovery(spark, folder)
    rows = (H.leaves_to_discovery(leaves, "r-test").unionByName(H.links_to_discovery(links, "r-test"))
            .unionByName(H.urls_to_products(urls, "pasarnusa")))
    H.hand_off(rows, f"{root}/stages")
    H.hand_off(rows, f"{root}/stages")
    stored = ST.read_stage(spark, f"{root}/stages")
    assert stored.count() == rows.count() == leaves.count() + links.count() + urls.count()
    products = jobs.pasarnusa_catalog_run(spark, folder)
    paths = CAT.publish_run(products, f"{root}/out", f"{root}/table", "20270101-000000", 2)
    CAT.publish_run(products, f"{root}/out2", f"{root}/table", "20270101-000000", 2)
    assert len(paths) == 1 and spark.read.parquet(f"{root}/table").count() == products.count()


def test_catalogue_runs_are_parts_of_the_captured_catalogue(spark, data_dir):
    from collections import Counter

    folder = os.path.join(data_dir, "sf0.01")
    every = compare.multiset(compare.spark_rows(jobs.union_products(spark, folder)))
    pn = jobs.pasarnusa_catalog_run(spark, folder)
    bl = jobs.belanjaku_catalog_run(spark, folder)
    for run in (pn, bl):
        rows = compare.multiset(compare.spark_rows(run.select(*PRODUCT_COLUMNS)))
        assert rows and not (rows - every)
    per_url = Counter((r.run_id, r.url) for r in bl.select("run_id", "url").collect())
    assert max(per_url.values()) == 1
    discovered = {(r.run_id, r.url) for r in jobs.belanjaku_discovery(spark, folder).collect()}
    firsts = {(r.run_id, r.url) for r in bl.select("run_id", "url").collect()}
    assert firsts and len(discovered) > 0


def test_stream_products_picks_up_only_new_files(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-")
    src, land = os.path.join(work, "all"), os.path.join(work, "landing")
    _split_table(os.path.join(folder, "captures.parquet"), src, 3)
    os.makedirs(land)
    files = sorted(os.listdir(src))
    os.link(os.path.join(src, files[0]), os.path.join(land, files[0]))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    first = SS.stream_products(spark, land, out, ckpt).count()
    for f in files[1:]:
        os.link(os.path.join(src, f), os.path.join(land, f))
    rows = SS.stream_products(spark, land, out, ckpt).select(*PRODUCT_COLUMNS)
    batch = jobs.union_products(spark, folder)
    assert 0 < first <= rows.count()
    assert compare.diff(compare.spark_rows(rows), compare.spark_rows(batch)) == ""


def test_catalogue_run_from_leaf_categories_and_dry_run(spark, data_dir):
    from catalog_spark.plans import catalog as CAT

    folder = os.path.join(data_dir, "sf0.01")
    caps, entries, pages = jobs.T.captures(spark, folder), jobs.T.queue_entries(spark, folder), jobs.T.category_pages(spark, folder)
    seeds = CAT.leaf_seed_entries(caps, pages)
    runs = {r.run_id for r in caps.where("marketplace = 'pasarnusa' AND stage = 'discovery'").select("run_id").distinct().collect()}
    assert {r.run_id for r in seeds.select("run_id").distinct().collect()} <= runs
    from_leaves = CAT.pasarnusa_catalog(caps, entries, pages, seeds="leaves")
    every = compare.multiset(compare.spark_rows(jobs.union_products(spark, folder)))
    rows = compare.multiset(compare.spark_rows(from_leaves.select(*PRODUCT_COLUMNS)))
    assert not (rows - every)
    dry = CAT.pasarnusa_catalog(caps, entries, pages, dry_run=True)
    full = jobs.pasarnusa_catalog_run(spark, folder)
    assert 0 < dry.count() <= full.count()


def test_feed_stream_quarantines_and_restarts(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    work = tempfile.mkdtemp(prefix="stream-")
    src, land = os.path.join(work, "all"), os.path.join(work, "landing")
    _split_table(os.path.join(folder, "feed_lines.parquet"), src, 3)
    os.makedirs(land)
    files = sorted(os.listdir(src))
    args = (os.path.join(work, "products"), os.path.join(work, "rejects"), os.path.join(work, "ckpt"))
    for f in files[:2]:
        os.link(os.path.join(src, f), os.path.join(land, f))
    SS.feed_load_with_quarantine(spark, land, *args)
    SS.feed_load_with_quarantine(spark, land, *args)
    os.link(os.path.join(src, files[2]), os.path.join(land, files[2]))
    rows = SS.feed_load_with_quarantine(spark, land, *args)
    assert compare.diff(compare.spark_rows(rows), brute.load_product_feed(folder)) == ""
    rejects = SS.read_batches(spark, args[1]).select("path", "line_no", "reason")
    assert compare.diff(compare.spark_rows(rejects), brute.feed_reject_lines(folder)) == ""
