"""Category trees and category links.

pasarnusa category pages hold the whole tree in the page state: a roots entry lists root
ids, and each node has a ``url`` and, unless it is a leaf, a ``child`` list of ids. The
walk is a recursive CTE over an edge table, so each level is one distributed join; the
path of ids travels with each row to stop cycles, and the path of child positions gives
depth-first order.

belanjaku category pages are plain HTML with category links inside a container element.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catalog_spark.functions.columns import present
from catalog_spark.operators import category_graphs
from catalog_spark.operators import html as html_readers
from catalog_spark.operators.pagestate import first_key, state_map
from catalog_spark.profiles import (
    BELANJAKU, BELANJAKU_CONTAINER_CLASS, BELANJAKU_LINK_CLASS, PASARNUSA_CATEGORY_PREFIX,
    PASARNUSA_ROOTS_KEY,
)
from catalog_spark.schemas import STATE_IDS
from catalog_spark.session import materialize

for _reader in (html_readers, category_graphs):
    cloudpickle.register_pickle_by_value(sys.modules[_reader.__name__])

_WALK = """
WITH RECURSIVE walk(page_key, id, path_ids, path_pos) MAX RECURSION LEVEL 100000 AS (
  SELECT page_key, id, array(id), array(rpos) FROM {roots}
  UNION ALL
  SELECT w.page_key, e.child_id, concat(w.path_ids, array(e.child_id)),
         concat(w.path_pos, array(e.cpos))
  FROM walk w JOIN {edges} e ON w.page_key = e.page_key AND w.id = e.parent_id
  WHERE NOT array_contains(w.path_ids, e.child_id)
)
SELECT page_key, id, path_ids, path_pos FROM walk
"""


def category_state(pages: DataFrame) -> DataFrame:
    """``(page_key, m)``: pasarnusa category pages with a valid state map."""
    return present(pages, ("page_key",), state_map("page"), "m").dropDuplicates(["page_key"])


def tree_tables(state: DataFrame):
    """Roots, nodes and edges of the category trees held in state maps.

    roots ``(page_key, rpos, id)``; nodes ``(page_key, id, has_child, url, n_child)``
    where ``n_child`` is NULL for a null ``child``; edges ``(page_key, parent_id, cpos,
    child_id)``.
    """
    roots_key = first_key(F.col("m"), PASARNUSA_ROOTS_KEY, how="contains")
    roots = (
        state.select("page_key", F.posexplode(
            F.from_json(F.col("m")[roots_key], "categories array<struct<id:string>>")["categories"]
        ).alias("rpos", "r"))
        .select("page_key", "rpos", F.col("r.id").alias("id"))
        .where(F.col("id").isNotNull())
    )
    entries = state.select("page_key", F.explode("m").alias("id", "value")).where(
        F.col("value").startswith("{"))
    members = F.from_json("value", "map<string,string>")
    nodes = entries.select(
        "page_key", "id", members.alias("mm")
    ).select(
        "page_key", "id",
        F.map_contains_key("mm", "child").alias("has_child"),
        F.col("mm")["url"].alias("url"),
        F.from_json(F.col("mm")["child"], STATE_IDS).alias("child"),
    )
    edges = (
        nodes.where(F.col("child").isNotNull())
        .select("page_key", F.col("id").alias("parent_id"), F.posexplode("child").alias("cpos", "c"))
        .select("page_key", "parent_id", "cpos", F.col("c.id").alias("child_id"))
        .where(F.col("child_id").isNotNull())
    )
    nodes = nodes.select("page_key", "id", "has_child", "url", F.size("child").alias("n_child"),
                         F.transform("child", lambda c: c["id"]).alias("child_ids"))
    return roots, nodes, edges


def walk_tree(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Every path from a root: ``(page_key, id, path_ids, path_pos)``.

    A child already on the path is not followed. Dangling ids appear as reached rows and
    end there, because no edge leaves them. Since a path never repeats a node, the walk is
    at most as deep as a page has nodes; the level limit is set far above that.
    """
    spark = roots.sparkSession
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")  # paths of all pages count together
    return spark.sql(_WALK, roots=roots, edges=edges)


def leaf_categories(state: DataFrame) -> DataFrame:
    """Leaf slugs of each page's tree: ``(page_key, ord, depth, category_slug)``.

    A node with no ``child`` member is a leaf; its url loses the category prefix. A node
    reached by two paths is emitted once per path. ``ord`` is the depth-first emission
    order, from the lexicographic order of child positions along the path.
    """
    roots, nodes, edges = tree_tables(state)
    walked = walk_tree(roots, edges)
    leaves = walked.join(nodes, ["page_key", "id"]).where(~F.col("has_child"))
    slug = F.regexp_replace("url", "^" + PASARNUSA_CATEGORY_PREFIX.replace(".", r"\."), "")
    order = F.row_number().over(Window.partitionBy("page_key").orderBy("path_pos"))
    return leaves.select(
        "page_key", order.cast("int").alias("ord"),
        (F.size("path_ids") - 1).cast("int").alias("depth"),
        slug.alias("category_slug"),
    )


FINDINGS = "array<struct<kind:string,node_id:string>>"


def tree_anomalies(state: DataFrame) -> DataFrame:
    """Problems of each page's tree: ``(page_key, kind, node_id)``.

    ``dangling``: a followed child id that is not a state key. ``cycle``: a child id that is
    already on the current path. ``empty``: a reached node with ``child: []``. ``shared``: a
    node reached by two or more paths. A page without cycles is settled by counting paths; only
    those of the others are walked one by one.
    """
    roots, nodes, edges = tree_tables(state)
    keys = state.select("page_key", F.map_keys("m").alias("keys"))
    graphs = keys.join(roots.groupBy("page_key").agg(F.collect_list("id").alias("roots")), "page_key").join(
        nodes.groupBy("page_key").agg(F.collect_list(F.struct("id", "child_ids", "n_child")).alias("nodes")), "page_key")
    read = F.udf(category_graphs.graph_findings, FINDINGS, useArrow=False)
    settled = materialize(graphs.select("page_key", read("roots", "keys", "nodes").alias("found")))
    cyclic = settled.where(F.col("found").isNull()).select("page_key")
    counted = settled.select("page_key", F.explode("found").alias("f")).select("page_key", "f.*").distinct()

    walked = walk_tree(materialize(roots.join(cyclic, "page_key", "left_semi")), edges)
    reached = walked.join(nodes, ["page_key", "id"], "left").join(keys, "page_key").where(
        F.array_contains("keys", F.col("id")) | (F.size("path_ids") > 1))
    is_node, is_key = F.col("has_child").isNotNull(), F.array_contains("keys", F.col("id"))
    cycles = F.transform(
        F.filter(F.coalesce(F.col("child_ids"), F.array().cast("array<string>")),
                 lambda c: F.array_contains(F.col("path_ids"), c)),
        lambda c: F.struct(F.lit("cycle").alias("kind"), c.alias("node_id")))

    def one(kind, cond):
        hit = F.array(F.struct(F.lit(kind).alias("kind"), F.col("id").alias("node_id")))
        return F.when(cond, hit).otherwise(F.array().cast(FINDINGS))

    findings = F.concat(cycles, one("dangling", ~is_key), one("empty", is_node & (F.col("n_child") == 0)), one("shared", is_node))
    followed = reached.select("page_key", F.explode(findings).alias("f")).groupBy("page_key", "f.kind", "f.node_id").agg(
        F.count(F.lit(1)).alias("n")).where((F.col("kind") != "shared") | (F.col("n") >= 2)).drop("n")
    return counted.unionByName(followed)


def category_links(pages: DataFrame) -> DataFrame:
    """Deepest category links of belanjaku category pages: ``(page_key, pos, url)``.

    Anchors whose class contains the level-4 link class, inside any element whose class
    list has the container class, in document order, resolved against the page URL. No
    dedupe: repeats give one row each.
    """
    container, link = BELANJAKU_CONTAINER_CLASS, BELANJAKU_LINK_CLASS

    def run(batches):
        return html_readers.links_batches(batches, container, link)

    # A page whose text never contains the link class has no such link, so it is not sent
    # to Python at all.
    src = (
        pages.where((F.col("marketplace") == BELANJAKU.marketplace) & (F.col("status") == 200)
                    & F.col("html").isNotNull() & F.col("html").contains(link))
        .select("page_key", "url", "html")
        .dropDuplicates(["page_key"])
    )
    return src.mapInPandas(run, "page_key bigint, pos int, url string")


def category_keys(urls: DataFrame, marketplace: str, url: str = "url") -> DataFrame:
    """Add ``category``: pasarnusa drops the category URL prefix; belanjaku takes the text
    after the last ``/`` (a query string stays part of it)."""
    if marketplace == BELANJAKU.marketplace:
        key = F.substring_index(F.col(url), "/", -1)
    else:
        key = F.regexp_replace(F.col(url), "^" + PASARNUSA_CATEGORY_PREFIX.replace(".", r"\."), "")
    return urls.withColumn("category", key)
