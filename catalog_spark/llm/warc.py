"""Derived WARC records: metadata and plain text of captured HTTP responses.

Each response with HTML or plain text yields a ``metadata`` record with its HTTP headers and a
``conversion`` record with its visible text. Both name the response in WARC-Refers-To and
each other in WARC-Concurrent-To, and keep its target URI, date and payload digest.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|"
                    r"p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")


def visible_text(page: str) -> str:
    """The text that a page shows, a line for each block, without tags, scripts and comments."""
    text = _BREAK.sub("\n", re.sub(r"\s+", " ", _HIDDEN.sub(" ", page)))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(_TAG.sub("", text)))).strip()


@F.pandas_udf(StringType())
def _visible(pages: pd.Series, types: pd.Series) -> pd.Series:
    return pd.Series([x if x is None or kind == "text/plain" else visible_text(x) for x, kind in zip(pages, types)], dtype=object)


def _record_id(source: Column, kind: str) -> Column:
    """A name-based UUID, the same each time a record is derived."""
    h = F.sha1(F.concat(F.lit(kind + " "), source))
    cut = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("5"), F.substring(h, 14, 3)),
           F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """Return two records for each response: warc_type, record_id, refers_to, concurrent_to,
    target_uri, date, source_payload_digest, content_type, content_length, block_digest, block.

    ``responses`` has record_id, target_uri, date (text), http_headers (the status line and
    headers as sent), payload_digest and payload (text). Missing headers and payloads are
    empty; a payload of another type than HTML or plain text gives a metadata record only. A
    repeated response gives the same records again; one without a record_id can't be referred
    to and gives none. Other columns are ignored.
    """
    headers = F.coalesce("http_headers", F.lit(""))
    kind = F.lower(F.regexp_extract(headers, r"(?im)^content-type:[ \t]*([^;\s]+)", 1))
    source = responses.where("record_id is not null").select(
        "record_id", "target_uri", "date", "payload_digest", headers.alias("headers"),
        F.coalesce("payload", F.lit("")).alias("payload"), F.when(kind == "", "text/html").otherwise(kind).alias("kind"))
    about = F.concat(F.lit("source-payload-digest: "), F.coalesce("payload_digest", F.lit("")), F.lit("\r\nsource-length: "),
                     F.octet_length("payload").cast("string"), F.lit("\r\n"),
                     F.regexp_replace(F.regexp_replace(F.trim("headers"), r"\s*\z", ""), r"(?m)^(?=.)", "source-http: "), F.lit("\r\n"))
    readable = F.col("kind").isin("text/html", "application/xhtml+xml", "text/plain")
    meta_id, text_id = (_record_id(F.col("record_id"), k) for k in ("metadata", "conversion"))

    def record(name, own, other, content_type, block):
        return F.struct(F.lit(name).alias("warc_type"), own.alias("record_id"), other.alias("concurrent_to"),
                        F.lit(content_type).alias("content_type"), block.alias("block"))

    texts = source.withColumn("text", _visible(F.when(readable, F.col("payload")), "kind"))
    records = F.array(record("metadata", meta_id, F.when(readable, text_id), "application/warc-fields", about),
                      record("conversion", text_id, meta_id, "text/plain; charset=utf-8", F.col("text")))
    each = texts.select(F.col("record_id").alias("refers_to"), "target_uri", "date", "payload_digest",
                        F.explode(F.filter(records, lambda r: r["block"].isNotNull())).alias("r"))
    return each.select("r.warc_type", "r.record_id", "refers_to", "r.concurrent_to", "target_uri", "date",
                       F.col("payload_digest").alias("source_payload_digest"), "r.content_type",
                       F.octet_length("r.block").cast("long").alias("content_length"),
                       F.concat(F.lit("sha256:"), F.sha2("r.block", 256)).alias("block_digest"), "r.block")


def serialized(records: DataFrame) -> DataFrame:
    """The records as WARC/1.1 text, one a row, ready to be written one after another."""
    fields = (("WARC-Type", "warc_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
              ("WARC-Concurrent-To", "concurrent_to"), ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"),
              ("WARC-Block-Digest", "block_digest"), ("Content-Type", "content_type"), ("Content-Length", "content_length"))
    lines = [F.concat(F.lit(f"{name}: "), F.col(c).cast("string"), F.lit("\r\n")) for name, c in fields]
    return records.select(F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("", *lines), F.lit("\r\n"), "block",
                                   F.lit("\r\n\r\n")).alias("record"))
