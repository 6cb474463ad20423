"""Degree, adjacency and knows-relation reports, plus sketches for sizing a load.

Degrees are counted with one aggregation over both ends of each edge; the
knows relation is reduced to undirected links (one row per pair of different
ids) before any neighbourhood work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphprep.catalog import KNOWS
from graphprep.functions.text import month_prefix
from graphprep.operators.edges import link_adjacency, parse_edges, undirected_links
from graphprep.plans.common import edges_of, knows_lines, knows_links, knows_links_sql, typed_edges_sql
from graphprep.sources import tables

QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)


def _ends(edges: DataFrame) -> DataFrame:
    """(edge_type, vertex_id, out, in) for both ends of every edge."""
    return edges.select("edge_type", F.inline(F.array(
        F.struct(F.col("src").alias("vertex_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("vertex_id"), F.lit(0).alias("o"), F.lit(1).alias("i")))))


def vertex_degrees(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Out- and in-degree of every vertex in every edge type (stored lines, repeats counted)."""
    return _ends(edges_of(spark, dataset_dir)).groupBy("edge_type", "vertex_id").agg(
        F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree"))


def knows_degree(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Distinct acquaintances per person and the person's row count in the dual listing."""
    lines = knows_lines(spark, dataset_dir)
    rows = lines.select(F.explode(F.array("src", "dst")).alias("person_id")).groupBy(
        "person_id").agg(F.count(F.lit(1)).alias("dual_rows"))
    degree = link_adjacency(undirected_links(lines)).groupBy(F.col("id").alias("person_id")).agg(
        F.count(F.lit(1)).alias("degree"))
    return rows.join(degree, "person_id", "left").select(
        "person_id", F.coalesce("degree", F.lit(0)).alias("degree"), "dual_rows")


def knows_degree_distribution(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How many persons have each number of distinct acquaintances."""
    return knows_degree(spark, dataset_dir).groupBy("degree").agg(F.count(F.lit(1)).alias("persons"))


def adjacency_lists(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Per directed type and source, its destinations (and properties) ordered by dst, property."""
    cat = tables.catalog(spark, dataset_dir)
    e = parse_edges(tables.edge_lines(spark, dataset_dir), cat.subset(cat.directed_types()), False)
    lists = e.groupBy("edge_type", "src").agg(
        F.array_sort(F.collect_list(F.struct("dst", "property"))).alias("_l"))
    return lists.select("edge_type", "src",
                        F.transform("_l", lambda s: s["dst"]).alias("destinations"),
                        F.transform("_l", lambda s: s["property"]).alias("properties"))


def knows_neighbour_lists(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Sorted distinct acquaintances per linked person."""
    adj = link_adjacency(knows_links(spark, dataset_dir))
    return adj.groupBy(F.col("id").alias("person_id")).agg(
        F.array_sort(F.collect_list("nbr")).alias("neighbours")).select(
        "person_id", "neighbours", F.size("neighbours").cast("bigint").alias("degree"))


def knows_distinct_pairs(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """One row per undirected knows pair: stored lines and first/last non-empty date."""
    k = knows_lines(spark, dataset_dir).where(F.col("src") != F.col("dst"))
    d = F.when(F.col("property") != "", F.col("property"))
    return k.groupBy(F.least("src", "dst").alias("person_a"), F.greatest("src", "dst").alias("person_b")).agg(
        F.count(F.lit(1)).alias("lines"), F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def knows_reciprocal_pairs(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Pairs stored in both directions, with the line count of each direction."""
    k = knows_lines(spark, dataset_dir).where(F.col("src") != F.col("dst"))
    a = F.least("src", "dst")
    forward = F.col("src") == a
    return (k.groupBy(a.alias("person_a"), F.greatest("src", "dst").alias("person_b"))
            .agg(F.count(F.when(forward, 1)).alias("count_ab"), F.count(F.when(~forward, 1)).alias("count_ba"))
            .where((F.col("count_ab") > 0) & (F.col("count_ba") > 0)))


def knows_growth_monthly(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """New knows links per month of their first date, with the running link total."""
    pairs = knows_distinct_pairs(spark, dataset_dir).withColumn("month", month_prefix("first_date"))
    monthly = pairs.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.count(F.lit(1)).alias("new_links"))
    # One row per month: a few hundred rows at most.
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("total_links", F.sum("new_links").over(upto).cast("bigint"))


def approx_degree_quantiles(spark: SparkSession, dataset_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate degree quantiles per edge type and side (exact maximum at q = 1)."""
    ends = _ends(edges_of(spark, dataset_dir)).select(
        "edge_type", F.when(F.col("o") == 1, "out").otherwise("in").alias("side"), "vertex_id")
    degrees = ends.groupBy("edge_type", "side", "vertex_id").agg(F.count(F.lit(1)).alias("d"))
    qs = [q for q in QUANTILES if q < 1.0]
    summary = degrees.groupBy("edge_type", "side").agg(
        F.percentile_approx("d", qs, accuracy).alias("_v"), F.max("d").alias("_max"))
    values = F.array(*[F.struct(F.lit(q).alias("q"), F.col("_v")[i].alias("value"))
                       for i, q in enumerate(qs)],
                     F.struct(F.lit(1.0).alias("q"), F.col("_max").alias("value")))
    return summary.select("edge_type", "side", F.inline(values)).select(
        "edge_type", "side", F.col("q").cast("double"), F.col("value").cast("bigint"))


def heavy_hitter_vertices(spark: SparkSession, dataset_dir: str, share: float = 0.01) -> DataFrame:
    """Vertices holding at least ``share`` of their type's edges at one end (exact degrees)."""
    e = edges_of(spark, dataset_dir)
    total = e.groupBy("edge_type").agg(F.count(F.lit(1)).alias("_n"))
    ends = _ends(e).select("edge_type", F.when(F.col("o") == 1, "out").otherwise("in").alias("side"),
                           "vertex_id")
    degrees = ends.groupBy("edge_type", "side", "vertex_id").agg(F.count(F.lit(1)).alias("degree_estimate"))
    # total has one row per edge type.
    return degrees.join(F.broadcast(total), "edge_type").where(
        F.col("degree_estimate") >= F.lit(share) * F.col("_n")).drop("_n")


def approx_distinct_vertices(spark: SparkSession, dataset_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct vertex ids per label over all edge types, and exact edge-end counts."""
    cat = tables.catalog(spark, dataset_dir)
    e = edges_of(spark, dataset_dir)
    ends = e.select(F.inline(F.array(
        F.struct(cat.source_label(F.col("edge_type")).alias("label"), F.col("src").alias("id")),
        F.struct(cat.destination_label(F.col("edge_type")).alias("label"), F.col("dst").alias("id")))))
    return ends.groupBy("label").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("vertices_estimate"),
        F.count(F.lit(1)).alias("edges"))


def edge_sample_per_type(spark: SparkSession, dataset_dir: str, k: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of ``min(k, n)`` well-formed lines per edge type.

    Every line gets a pseudo-random key from a seeded hash of (file_name,
    line_no); the sample is the k smallest keys per type. A per-type threshold
    from the type's size keeps only a few more than k candidates before the
    per-type ranking, and is raised until it leaves at least k (or all) lines.
    """
    e = edges_of(spark, dataset_dir, keep_origin=True)
    key = (F.xxhash64(F.lit(seed), "file_name", "line_no").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
           / F.lit(float(2 ** 63)))
    e = e.withColumn("_u", key)
    sizes = {r.edge_type: r.n for r in e.groupBy("edge_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    margin = 1.0
    while True:
        cut = {t: min(1.0, (k + 10 * k ** 0.5 + 100) * margin / n) for t, n in sizes.items()}
        limit = F.create_map(*[F.lit(x) for kv in cut.items() for x in kv])[F.col("edge_type")]
        cand = e.where(F.col("_u") <= limit)
        got = {r.edge_type: r.n for r in cand.groupBy("edge_type").agg(F.count(F.lit(1)).alias("n")).collect()}
        if all(got.get(t, 0) >= min(k, n) for t, n in sizes.items()):
            break
        margin *= 4
    rank = F.row_number().over(Window.partitionBy("edge_type").orderBy("_u", "file_name", "line_no"))
    return cand.withColumn("_r", rank).where(F.col("_r") <= k).select(
        "edge_type", "file_name", "line_no", "src", "dst", "property")


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL, for the tests
# ---------------------------------------------------------------------------

VERTEX_DEGREES_SQL = f"""
WITH e AS ({typed_edges_sql()})
SELECT edge_type, vertex_id, sum(o) AS out_degree, sum(i) AS in_degree FROM (
  SELECT edge_type, src AS vertex_id, 1 AS o, 0 AS i FROM e
  UNION ALL SELECT edge_type, dst, 0, 1 FROM e) x GROUP BY ALL"""

_KNOWS_SQL = f"({typed_edges_sql([KNOWS])})"

KNOWS_DEGREE_SQL = f"""
WITH l AS ({knows_links_sql()}),
d AS (SELECT id, count(*) AS degree FROM (SELECT a AS id FROM l UNION ALL SELECT b FROM l) x GROUP BY id),
r AS (SELECT id, count(*) AS dual_rows FROM (SELECT src AS id FROM {_KNOWS_SQL} k UNION ALL SELECT dst FROM {_KNOWS_SQL} k2) y GROUP BY id)
SELECT r.id AS person_id, coalesce(d.degree, 0) AS degree, r.dual_rows FROM r LEFT JOIN d USING (id)"""

KNOWS_DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, count(*) AS persons FROM ({KNOWS_DEGREE_SQL}) k GROUP BY degree"""

ADJACENCY_LISTS_SQL = f"""
SELECT edge_type, src, list(dst ORDER BY dst, property) AS destinations,
       list(property ORDER BY dst, property) AS properties
FROM ({typed_edges_sql()}) e WHERE edge_type <> 'person_knows_person' GROUP BY edge_type, src"""

KNOWS_NEIGHBOUR_LISTS_SQL = f"""
WITH l AS ({knows_links_sql()}),
adj AS (SELECT a AS id, b AS nbr FROM l UNION ALL SELECT b, a FROM l)
SELECT id AS person_id, list(nbr ORDER BY nbr) AS neighbours, count(*) AS degree FROM adj GROUP BY id"""

KNOWS_DISTINCT_PAIRS_SQL = f"""
SELECT least(src, dst) AS person_a, greatest(src, dst) AS person_b, count(*) AS lines,
       min(nullif(property, '')) AS first_date, max(nullif(property, '')) AS last_date
FROM {_KNOWS_SQL} k WHERE src <> dst GROUP BY ALL"""

KNOWS_RECIPROCAL_PAIRS_SQL = f"""
SELECT least(src, dst) AS person_a, greatest(src, dst) AS person_b,
       count(*) FILTER (WHERE src < dst) AS count_ab, count(*) FILTER (WHERE src > dst) AS count_ba
FROM {_KNOWS_SQL} k WHERE src <> dst GROUP BY ALL
HAVING count(*) FILTER (WHERE src < dst) > 0 AND count(*) FILTER (WHERE src > dst) > 0"""

KNOWS_GROWTH_MONTHLY_SQL = f"""
WITH p AS ({KNOWS_DISTINCT_PAIRS_SQL}),
m AS (SELECT substr(first_date, 1, 7) AS month, count(*) AS new_links FROM p
      WHERE regexp_matches(first_date, '^[0-9]{{4}}-[0-9]{{2}}') GROUP BY ALL)
SELECT month, new_links, sum(new_links) OVER (ORDER BY month) AS total_links FROM m"""

HEAVY_HITTER_VERTICES_SQL = f"""
WITH e AS ({typed_edges_sql()}),
n AS (SELECT edge_type, count(*) AS n FROM e GROUP BY edge_type),
d AS (SELECT edge_type, 'out' AS side, src AS vertex_id, count(*) AS degree_estimate FROM e GROUP BY ALL
      UNION ALL SELECT edge_type, 'in', dst, count(*) FROM e GROUP BY ALL)
SELECT d.* FROM d JOIN n USING (edge_type) WHERE degree_estimate >= 0.01 * n"""
