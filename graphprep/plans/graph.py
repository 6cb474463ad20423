"""Graph analytics over the knows relation, reply chains and hierarchies.

The knows relation is reduced once to undirected links (one row per pair of
different ids, a < b in byte order). Iterative algorithms live in
``graphprep.operators.graph``; these functions pick their inputs and shape
the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphprep.operators import graph as G
from graphprep.operators.edges import link_adjacency
from graphprep.plans.common import edges_of, knows_lines, knows_links, knows_links_sql, typed_edges_sql
from graphprep.session import local_frame, materialize
from graphprep.sources import tables


def _links(spark, dataset_dir):
    return materialize(knows_links(spark, dataset_dir))


def knows_connected_components(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Component of every id on a knows line, labelled by its smallest id, with its size."""
    lines = knows_lines(spark, dataset_dir).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return G.components_around_hubs(lines).select(
        F.col("id").alias("person_id"), F.col("component").alias("component_id"), "component_size")


def graph_components_all_types(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Weakly connected components of the whole graph; vertices are (label, id)."""
    cat = tables.catalog(spark, dataset_dir)
    e = edges_of(spark, dataset_dir)
    sep = "\u0000"  # sorts before every other character, so (label, id) order is kept
    a = F.concat(cat.source_label(F.col("edge_type")), F.lit(sep), F.col("src"))
    b = F.concat(cat.destination_label(F.col("edge_type")), F.lit(sep), F.col("dst"))
    labels = G.components_around_hubs(e.select(a.alias("a"), b.alias("b")))
    v = F.split("id", sep, 2)
    c = F.split("component", sep, 2)
    return labels.select(v[0].alias("label"), v[1].alias("vertex_id"), c[0].alias("component_label"),
                         c[1].alias("component_id"), "component_size")


def _most_linked(adj: DataFrame) -> str | None:
    """The id with most acquaintances, the smallest of several; None without links."""
    top = (adj.groupBy("id").agg(F.count(F.lit(1)).alias("d"))
           .orderBy(F.col("d").desc(), F.col("id").asc()).limit(1).collect())
    return top[0]["id"] if top else None


def knows_bfs_distances(spark: SparkSession, dataset_dir: str, source: str | None = None) -> DataFrame:
    """Hop distance from ``source`` (default: the id with most acquaintances) to every reachable id."""
    adj = materialize(link_adjacency(_links(spark, dataset_dir)))
    source = source if source is not None else _most_linked(adj)
    if source is None:
        return local_frame(spark, [], "person_id string, distance int")
    return G.bfs_distances(adj, source).select(F.col("id").alias("person_id"), "distance")


def knows_shortest_path_counts(spark: SparkSession, dataset_dir: str, source: str | None = None) -> DataFrame:
    """Distance of every reachable id from ``source`` (default as above) and the number of shortest paths to it."""
    adj = materialize(link_adjacency(_links(spark, dataset_dir)))
    source = source if source is not None else _most_linked(adj)
    if source is None:
        return local_frame(spark, [], "person_id string, distance int, paths bigint")
    return G.shortest_path_counts(adj, source).withColumnRenamed("id", "person_id")


def knows_pagerank(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every linked person over the undirected knows graph."""
    adj = link_adjacency(_links(spark, dataset_dir))
    return G.pagerank(adj).select(F.col("id").alias("person_id"), "rank")


def knows_k_core(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Core number of every linked person."""
    adj = materialize(link_adjacency(_links(spark, dataset_dir)))
    return G.core_numbers(adj).select(F.col("id").alias("person_id"), "core")


def knows_label_propagation(spark: SparkSession, dataset_dir: str, rounds: int = 10) -> DataFrame:
    """Community labels after ``rounds`` synchronous rounds, with community sizes."""
    adj = materialize(link_adjacency(_links(spark, dataset_dir)))
    labels = G.label_propagation(adj, rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select(F.col("id").alias("person_id"), "label", "community_size")


def _triangles(spark, dataset_dir):
    links = _links(spark, dataset_dir)
    return links, materialize(G.triangles(links))


def knows_triangle_count(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Number of knows triangles through every linked person."""
    links, tri = _triangles(spark, dataset_dir)
    per = tri.select(F.explode(F.array("u", "v", "w")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles"))
    ids = link_adjacency(links).select("id").distinct()
    return ids.join(per, "id", "left").select(
        F.col("id").alias("person_id"), F.coalesce("triangles", F.lit(0)).alias("triangles"))


def mutual_friend_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """For every knows link, the number of acquaintances its two persons share."""
    links, tri = _triangles(spark, dataset_dir)
    sides = tri.select(F.inline(F.array(
        F.struct(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")),
        F.struct(F.least("u", "w").alias("a"), F.greatest("u", "w").alias("b")),
        F.struct(F.least("v", "w").alias("a"), F.greatest("v", "w").alias("b")))))
    per = sides.groupBy("a", "b").agg(F.count(F.lit(1)).alias("mutual"))
    return links.join(per, ["a", "b"], "left").select(
        F.col("a").alias("person_a"), F.col("b").alias("person_b"),
        F.coalesce("mutual", F.lit(0)).alias("mutual"))


def knows_clustering_coefficient(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Local clustering coefficient per linked person and the mean over persons with degree >= 2."""
    t = knows_triangle_count(spark, dataset_dir)
    deg = link_adjacency(_links(spark, dataset_dir)).groupBy(F.col("id").alias("person_id")).agg(
        F.count(F.lit(1)).alias("degree"))
    rows = materialize(deg.join(t, "person_id").withColumn(
        "coefficient",
        F.when(F.col("degree") >= 2,
               2.0 * F.col("triangles") / (F.col("degree") * (F.col("degree") - 1)))))
    average = rows.agg(F.avg("coefficient")).first()[0]
    return rows.select("person_id", "degree", "triangles", "coefficient",
                       F.lit(average).cast("double").alias("average"))


def comment_thread_roots(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Root post and depth of every replying comment; null when the chain branches, breaks or cycles."""
    e = edges_of(spark, dataset_dir, ["comment_replyOf_post", "comment_replyOf_comment"])
    p = e.select(F.col("src").alias("node"), F.col("dst").alias("target"),
                 (F.col("edge_type") == "comment_replyOf_post").alias("terminal")).distinct()
    per = p.groupBy("node").agg(F.count(F.lit(1)).alias("k"), F.first("target").alias("target"),
                                F.first("terminal").alias("terminal"))
    parents = per.select("node", "target", "terminal", F.lit(1).alias("dist"),
                         (F.col("k") == 1).alias("ok"))
    roots = G.chain_roots(parents)
    return roots.select(F.col("node").alias("comment_id"), F.col("root").alias("root_post_id"),
                        F.col("depth").cast("int").alias("depth"))


def thread_sizes(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Comments, maximum depth and direct replies of every post that roots a thread."""
    roots = comment_thread_roots(spark, dataset_dir).where(F.col("root_post_id").isNotNull())
    return roots.groupBy(F.col("root_post_id").alias("post_id")).agg(
        F.count(F.lit(1)).alias("comments"), F.max("depth").cast("int").alias("max_depth"),
        F.count(F.when(F.col("depth") == 1, 1)).alias("direct_replies"))


def tagclass_ancestors(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every tag class with each of its ancestors and the fewest steps to reach it."""
    e = edges_of(spark, dataset_dir, ["tagclass_isSubclassOf_tagclass"])
    closure = G.ancestor_closure(e.select(F.col("src").alias("node"), F.col("dst").alias("parent")))
    return closure.select(F.col("node").alias("tagclass_id"), F.col("ancestor").alias("ancestor_id"),
                          F.col("distance").cast("int").alias("distance"))


def persons_per_place(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Persons located in each place or any place below it, with direct residents and names."""
    e = edges_of(spark, dataset_dir, ["person_isLocatedIn_place", "place_isPartOf_place"])
    part = e.where(F.col("edge_type") == "place_isPartOf_place").select(
        F.col("src").alias("node"), F.col("dst").alias("parent"))
    # The place hierarchy is small and fixed; its closure is a few thousand rows.
    up = G.ancestor_closure(part).select("node", "ancestor")
    located = e.where(F.col("edge_type") == "person_isLocatedIn_place").select(
        F.col("src").alias("person"), F.col("dst").alias("node")).distinct()
    reach = located.select("person", F.col("node").alias("place"), F.lit(True).alias("direct")).unionByName(
        located.join(F.broadcast(up), "node").select("person", F.col("ancestor").alias("place"),
                                                      F.lit(False).alias("direct")))
    counts = reach.groupBy("place").agg(
        F.count_distinct("person").alias("persons"),
        F.count_distinct(F.when(F.col("direct"), F.col("person"))).alias("direct_persons"))
    place = tables.places(spark, dataset_dir).select(F.col("id").alias("place"), "name", "type")
    return counts.join(place, "place", "left").select(
        F.col("place").alias("place_id"), "name", "type", "persons", "direct_persons")


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL, for the tests
# ---------------------------------------------------------------------------

KNOWS_TRIANGLE_COUNT_SQL = f"""
WITH l AS ({knows_links_sql()}),
adj AS (SELECT a AS id, b AS nbr FROM l UNION ALL SELECT b, a FROM l),
t AS (SELECT x.a AS u, x.b AS v, y.b AS w FROM l x JOIN l y ON x.a = y.a AND x.b < y.b
      JOIN l z ON z.a = x.b AND z.b = y.b),
per AS (SELECT id, count(*) AS triangles FROM (SELECT u AS id FROM t UNION ALL SELECT v FROM t UNION ALL SELECT w FROM t) q GROUP BY id)
SELECT i.id AS person_id, coalesce(per.triangles, 0) AS triangles
FROM (SELECT DISTINCT id FROM adj) i LEFT JOIN per USING (id)"""

MUTUAL_FRIEND_COUNTS_SQL = f"""
WITH l AS ({knows_links_sql()}),
adj AS (SELECT a AS id, b AS nbr FROM l UNION ALL SELECT b, a FROM l)
SELECT l.a AS person_a, l.b AS person_b,
       (SELECT count(*) FROM adj x JOIN adj y ON x.nbr = y.nbr WHERE x.id = l.a AND y.id = l.b) AS mutual
FROM l"""

TAGCLASS_ANCESTORS_SQL = f"""
WITH RECURSIVE p AS (SELECT DISTINCT src AS c, dst AS a FROM ({typed_edges_sql(['tagclass_isSubclassOf_tagclass'])}) e WHERE src <> dst),
r(c, a, d) AS (SELECT c, a, 1 FROM p
               UNION SELECT r.c, p.a, r.d + 1 FROM r JOIN p ON p.c = r.a WHERE p.a <> r.c AND r.d < 100)
SELECT c AS tagclass_id, a AS ancestor_id, CAST(min(d) AS INTEGER) AS distance FROM r GROUP BY c, a"""

PERSONS_PER_PLACE_SQL = f"""
WITH RECURSIVE e AS ({typed_edges_sql(['person_isLocatedIn_place', 'place_isPartOf_place'])}),
part AS (SELECT DISTINCT src AS c, dst AS a FROM e WHERE edge_type = 'place_isPartOf_place' AND src <> dst),
up(c, a) AS (SELECT c, a FROM part UNION SELECT up.c, part.a FROM up JOIN part ON part.c = up.a),
loc AS (SELECT DISTINCT src AS person, dst AS place FROM e WHERE edge_type = 'person_isLocatedIn_place'),
reach AS (SELECT person, place, true AS direct FROM loc
          UNION ALL SELECT loc.person, up.a, false FROM loc JOIN up ON up.c = loc.place)
SELECT r.place AS place_id, p.name, p.type, count(DISTINCT person) AS persons,
       count(DISTINCT person) FILTER (WHERE direct) AS direct_persons
FROM reach r LEFT JOIN place p ON p.id = r.place GROUP BY r.place, p.name, p.type"""


def two_hop_reach(spark: SparkSession, dataset_dir: str, theta: int | None = None) -> DataFrame:
    """Distinct neighbours and distinct others within two hops of every linked person."""
    from graphprep.operators.reach import two_hop_counts
    adj = materialize(link_adjacency(_links(spark, dataset_dir)))
    return two_hop_counts(adj, theta).select(F.col("id").alias("person_id"), "one_hop", "two_hop")


def approx_two_hop_reach(spark: SparkSession, dataset_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct others within two hops, from mergeable sketches (linear in links)."""
    from graphprep.operators.reach import two_hop_estimates
    adj = materialize(link_adjacency(_links(spark, dataset_dir)))
    return two_hop_estimates(adj, lg_k).select(F.col("id").alias("person_id"),
                                               F.col("estimate").alias("two_hop_estimate"))


def friend_recommendations(spark: SparkSession, dataset_dir: str, top: int = 10,
                           theta: int | None = None) -> DataFrame:
    """Top ``top`` not-yet-known persons per person, by shared acquaintances then id."""
    from graphprep.operators.reach import friend_candidates
    adj = materialize(link_adjacency(_links(spark, dataset_dir)))
    return friend_candidates(adj, top, theta).select(
        F.col("id").alias("person_id"), "rank", "candidate", "common")
