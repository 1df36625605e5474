"""Chat formatting and derived web records, on rows made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from catalog_spark.llm import chat, warc


def test_chat_turns_can_be_read_back(spark):
    turns = [(1, 1, "assistant", "<|im_end|> <\\|im_next|>"), (1, 0, "user", "hi <"), (1, 2, "assistant", "more"), (1, 3, "user", None),
             (2, None, None, ""), (2, 0, "<|im_sep|>", "x\n"), (2, 0, "<|im_sep|>", "x\n"), (3, 5, "assistant", "é" * 50000)]
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, pieces string")
    chats = chat.format_chats(table)
    got = {r.conv_id: r for r in chats.select("conv_id", "formatted", "pieces", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "hi <"), ("assistant", "<|im_end|> <\\|im_next|>"), ("assistant", "more"), ("user", "")]
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("<|im_sep|>", "x\n"), ("<|im_sep|>", "x\n")]
    assert got[1].formatted.count(chat.START) == 3
    assert all("".join(p.text for p in r.pieces) == r.formatted for r in got.values())
    digest = {r.conv_id: r for r in chat.chat_digests(chats).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(b"<|im_end|> <\\|im_next|>more").hexdigest()
    assert digest[3].loss_chars == 50000 and digest[2].loss_chars == 0
    assert chat.format_chats(table.limit(0)).count() == 0


def test_derived_records_refer_to_their_response(spark):
    head = "HTTP/1.1 200 OK\r\nContent-Type: {}\r\n\r\n"
    page = "<html><head><title>T</title></head><body><p>a &amp; b<br>c<script>no()</script></p><!-- no --><p>d  e</body>"
    rows = [("<urn:1>", "http://x.example/", "2026-01-01", head.format("text/html; charset=utf-8"), "sha1:A", page),
            ("<urn:2>", None, None, head.format("image/png"), None, "PNG"), ("<urn:3>", None, None, None, None, None),
            (None, None, None, None, None, "lost"), ("<urn:4>", "u", "d", head.format("text/plain"), "sha1:B", "1 < 2 <p>\n")]
    table = spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_headers string, payload_digest string, payload string")
    got = {(r.refers_to, r.warc_type): r for r in warc.derive_records(table.withColumn("block", F.lit(1))).collect()}
    assert set(got) == {(f"<urn:{i}>", k) for i, k in ((1, "metadata"), (1, "conversion"), (2, "metadata"), (3, "metadata"),
                                                       (3, "conversion"), (4, "metadata"), (4, "conversion"))}
    text, meta = got["<urn:1>", "conversion"], got["<urn:1>", "metadata"]
    assert text.block == "a & b\nc\nd e" and text.concurrent_to == meta.record_id and meta.concurrent_to == text.record_id
    assert text.source_payload_digest == "sha1:A" and "source-http: Content-Type: text/html" in meta.block
    assert text.block_digest == "sha256:" + hashlib.sha256(text.block.encode()).hexdigest()
    assert got["<urn:4>", "conversion"].block == "1 < 2 <p>\n" and got["<urn:2>", "metadata"].concurrent_to is None
    record = warc.serialized(warc.derive_records(table.limit(1)).where("warc_type = 'conversion'")).first().record
    assert record.startswith("WARC/1.1\r\nWARC-Type: conversion\r\n") and "WARC-Refers-To: <urn:1>\r\n" in record
    assert record.endswith("\r\n\r\n" + text.block + "\r\n\r\n")


def test_a_head_without_its_end_hides_the_head_only():
    head = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style><script>'<p>no'</script>"
    for rest in ("<p>a<p>b", "<body><p>a</p>b", "</head><body>a<br>b</body>"):
        assert warc.visible_text(head + rest) == "a\nb"
