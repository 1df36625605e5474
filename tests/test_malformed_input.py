"""Inputs that are almost well-formed must neither lose data nor invent any.

All lines, bodies and pages here are made up for the tests.
"""

import json
import os

from pyspark.sql import functions as F

from catalog_spark import jobs
from catalog_spark.operators import layout, lookups, pagestate
from catalog_spark.sources import feeds


def test_feed_line_with_more_than_one_object_is_a_reject(spark):
    lines = spark.createDataFrame([("f", 1, '{"name":"a"}'), ("f", 2, '{"name":"a"}{"name":"b"}'), ("f", 3, '{"name":"a"} x'),
                                   ("f", 4, '{"name":"a"},{"name":"b"}')], "path string, line_no long, line string")
    assert [r.line_no for r in feeds.parse_feed_lines(lines).collect()] == [1]
    assert sorted(r.line_no for r in feeds.feed_rejects(lines).collect()) == [2, 3, 4]


def test_batched_body_with_trailing_text_is_a_reject(spark):
    bodies = ['[{"a":1},{"b":2}]', '[{"a":1}] x', '{"a":1}{"b":2}', '[{"a":1,"a":2},null]']
    captures = spark.createDataFrame([(i, "pasarnusa", "products", 200, b) for i, b in enumerate(bodies)],
                                     "page_key long, marketplace string, stage string, status int, body string")
    docs = {(r.page_key, r.pos): r.doc for r in lookups.unbatch_responses(captures).collect()}
    assert set(docs) == {(0, 1), (0, 2), (3, 1), (3, 2)}
    assert docs[3, 1] == '{"a":1,"a":2}'
    assert sorted(r.page_key for r in lookups.unbatch_rejects(captures).collect()) == [1, 2]


def test_option_axis_without_options_keeps_the_others(spark):
    axes = "array<struct<name:string,option:array<struct<productVariantOptionID:string,value:string>>>>"
    row = spark.createDataFrame([([("colour", None), ("size", [("7", "XL")])], ["7"])], f"variants {axes}, ids array<string>")
    found = row.select(layout.resolved_options(F.col("variants"), F.col("ids")).alias("o")).first().o
    assert [(o.key, o.value) for o in found] == [("size", "XL")]


def test_page_state_keeps_member_order_and_text_values(spark):
    state = '{"x":{"z":1,"b":null,"a":{"y":"2","c":[]}},"t":"true","n":12,"s":"{not json","d":"2026-07-01 x","o":null,"e":{}}'
    page = spark.createDataFrame([(1, f"<script>window.__cache={state};</script>")], "page_key long, page string")
    rows = sorted(pagestate.extract_page_state(page).collect(), key=lambda r: r.pos)
    pairs = lambda text: json.loads(text, object_pairs_hook=list)
    assert [(r.key, pairs(r.value)) for r in rows] == pairs(state)


def test_stream_reads_a_folder_of_files_by_path_and_by_uri(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001", "queue_entries.parquet")
    spark.read.parquet(source).repartition(3).write.parquet(f"{tmp_path}/queue_entries.parquet")
    expected = jobs.stream_dedupe_urls(spark, os.path.join(data_dir, "sf0.001")).count()
    assert expected > 0
    for folder in (str(tmp_path), f"file://{tmp_path}"):
        assert jobs.stream_dedupe_urls(spark, folder).count() == expected
