"""Incremental fetch plans: no run fetches a product that an earlier run already asked for.

Requests issued so far are kept in a stored set of (marketplace, key, started, run_id): the first run
that queued or captured a request. A call needs that set and the new entries and captures only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_spark.functions.columns import canonical_get
from catalog_spark.operators import lookups as LK
from catalog_spark.profiles import BELANJAKU, PASARNUSA
from catalog_spark.session import materialize, path_kind
from catalog_spark.sources import queue as Q

ISSUED_DDL = "marketplace string, key string, started timestamp, run_id string"


def request_sights(entries: DataFrame, captures: DataFrame) -> DataFrame:
    """Every place where a run asks for a product: ``marketplace, key, run_id, seq, url``.

    Captures have neither ``seq`` nor ``url``. The key is the canonical URL (belanjaku) or the shop and
    product keys (pasarnusa); entries without both are left out.
    """
    def key(shop, product):
        return F.concat(shop, F.lit("/"), product)

    queued = Q.product_requests(entries)
    bl = queued.where(F.col("queue") == Q.BELANJAKU_PRODUCTS).select(
        F.lit(BELANJAKU.marketplace).alias("marketplace"), canonical_get("url").alias("key"), "run_id", "seq", "url")
    pn = LK.product_keys(queued.where(F.col("queue") == Q.PASARNUSA_PRODUCTS)).select(
        F.lit(PASARNUSA.marketplace).alias("marketplace"), key(F.col("shop_domain"), F.col("product_key")).alias("key"), "run_id", "seq", "url")
    nothing = (F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("url"))
    gets = captures.where(F.col("method") == "GET").select(
        F.lit(BELANJAKU.marketplace).alias("marketplace"), canonical_get("url").alias("key"), "run_id", *nothing)
    posts = LK.request_keys(captures.where(F.col("method") == "POST"), ("run_id",)).select(
        F.lit(PASARNUSA.marketplace).alias("marketplace"), key(F.col("shop_domain"), F.col("product_key")).alias("key"), "run_id", *nothing)
    return bl.unionByName(pn).unionByName(gets).unionByName(posts).where(F.col("key").isNotNull())


def plan_new_fetches(entries: DataFrame, captures: DataFrame, issued_path: str) -> DataFrame:
    """``(seq, run_id, marketplace, url)``: the requests that each run is the first to ask for.

    Runs are ordered by their earliest entry or capture, then by name. A request belongs to the first
    run that queued or captured it; that run fetches it if it is in its queue. The set at
    ``issued_path`` is read, if there is one, and extended by what is new, so planning a run again gives the
    same rows and adds nothing. One grouped ``min`` finds the first run, and combines on the map side.
    """
    spark = entries.sparkSession
    known = spark.createDataFrame([], ISSUED_DDL)
    if path_kind(spark, issued_path):
        known = spark.read.schema(ISSUED_DDL).parquet(issued_path)
    times = entries.select("run_id", F.col("pushed_at").alias("t")).unionByName(
        captures.select("run_id", F.col("fetched_at").alias("t"))).unionByName(known.select("run_id", F.col("started").alias("t")))
    runs = times.groupBy("run_id").agg(F.min("t").alias("started"))
    last = F.lit((1 << 63) - 1)
    first = F.struct("started", "run_id", F.coalesce("seq", last).alias("seq"), "url")
    sights = request_sights(entries, captures).join(runs, "run_id").select(
        "marketplace", "key", first.alias("sight"), F.lit(None).cast("struct<started:timestamp,run_id:string>").alias("known"))
    before = known.select("marketplace", "key", F.struct("started", "run_id", last.alias("seq"), F.lit(None).cast("string").alias("url")).alias("sight"),
                          F.struct("started", "run_id").alias("known"))
    firsts = materialize(sights.unionByName(before).groupBy("marketplace", "key").agg(
        F.min("sight").alias("sight"), F.min("known").alias("known")))
    new = F.col("known").isNull() | (F.struct("sight.started", "sight.run_id") < F.col("known"))
    firsts.where(new).select("marketplace", "key", "sight.started", "sight.run_id").write.mode("append").parquet(issued_path)
    return firsts.where(F.col("sight.url").isNotNull()).select("sight.seq", "sight.run_id", "marketplace", "sight.url")
