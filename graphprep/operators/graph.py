"""Iterative graph operators as DataFrame jobs.

Each round is a handful of joins and aggregations; the round's result is
checkpointed (see ``graphprep.session.materialize``), so plans stay small and a
lost executor recomputes from the last round only. Vertex ids are strings
compared in byte order.

Frames:

* links ``(a, b)``: undirected, one row per pair, ``a < b``;
* adjacency ``(id, nbr)``: both directions of every link.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphprep.session import local_frame, materialize


def _fingerprint(df: DataFrame, cols) -> tuple:
    """(rows, order-free checksum) of a set of rows, in one aggregation."""
    h = F.xxhash64(*cols).cast("decimal(38,0)")
    r = df.agg(F.count(F.lit(1)), F.sum(h)).first()
    return r[0], r[1]


# ---------------------------------------------------------------------------
# Connected components: alternating large-star / small-star rounds
# (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014).
# Edges are kept as (child, parent) with parent < child; at convergence every
# component is a star around its smallest vertex.
# ---------------------------------------------------------------------------

def _large_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("child").agg(F.min("parent").alias("m")).withColumnRenamed("child", "parent")
    j = e.join(m, "parent", "left")
    return j.select("child", F.coalesce("m", "parent").alias("parent")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("child").agg(F.min("parent").alias("m"))
    j = e.join(m, "child")
    moved = j.where(F.col("parent") != F.col("m")).select(
        F.col("parent").alias("child"), F.col("m").alias("parent"))
    return moved.unionByName(m.select("child", F.col("m").alias("parent"))).distinct()


def connected_components(links: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """(id, component) where component is the smallest id connected to ``id``.

    ``links`` has columns (a, b); ``vertices`` (id) adds vertices without links,
    each its own component.
    """
    e = materialize(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct())
    last = _fingerprint(e, ["child", "parent"])
    while True:
        e = materialize(_small_star(_large_star(e)))
        now = _fingerprint(e, ["child", "parent"])
        if now == last:
            break
        last = now
    labelled = e.select(F.col("child").alias("id"), F.col("parent").alias("component"))
    roots = e.select(F.col("parent").alias("id")).distinct().withColumn("component", F.col("id"))
    out = labelled.unionByName(roots.join(labelled.select("id"), "id", "left_anti"))
    if vertices is not None:
        alone = vertices.select("id").distinct().join(out.select("id"), "id", "left_anti")
        out = out.unionByName(alone.withColumn("component", F.col("id")))
    return out


def with_component_size(labels: DataFrame, component_col: str = "component") -> DataFrame:
    """Add the number of vertices sharing each component label."""
    sizes = labels.groupBy(component_col).agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, component_col)


HUBS = 20_000  # so many vertices with the most links are sent to every task
FEW_VERTICES = 500_000  # so many vertices outside the largest group are sent to every task


def components_around_hubs(links: DataFrame) -> DataFrame:
    """(id, component, component_size) of every vertex of ``links`` (a, b), text ids; component is its smallest id.

    Most vertices of a large graph stand next to a hub, and hubs share neighbours. So
    one aggregation finds the largest group, whatever its size. Only links that leave it
    or lie outside it then take part in the rounds of ``connected_components``. ``links``
    is read three times and may hold repeats; a link of a vertex with itself adds the vertex.
    """
    spark = links.sparkSession
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    top = [r["id"] for r in degrees.orderBy(F.desc("links"), "id").limit(HUBS).select("id").collect()]
    if not top:
        return local_frame(spark, [], "id string, component string, component_size bigint")
    hubs = materialize(local_frame(spark, list(enumerate(top)), "hub int, name string").coalesce(1))

    def hub_of(end: str) -> DataFrame:
        return F.broadcast(hubs.select(F.col("name").alias(end), F.col("hub").alias(f"hub_{end}")))

    near = links.join(hub_of("a"), "a", "left").join(hub_of("b"), "b", "left").select(
        F.explode(F.array("a", "b")).alias("id"), F.least("hub_a", "hub_b").alias("low"), F.greatest("hub_a", "hub_b").alias("high"))
    near = materialize(near.groupBy("id").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    groups = connected_components(near.where("low < high").select(F.col("low").alias("a"), F.col("high").alias("b")),
                                  hubs.select(F.col("hub").alias("id")))
    # One row per hub. A group is named after one of its hubs, a vertex without a hub after itself.
    groups = materialize(groups.join(F.broadcast(hubs.withColumnRenamed("hub", "component")), "component").select(
        F.col("id").alias("low"), F.col("name").alias("group")))
    grouped = near.join(F.broadcast(groups), "low", "left").select("id", F.coalesce("group", "id").alias("group"))
    largest = (near.where("low IS NOT NULL").groupBy("low").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(groups), "low")
               .groupBy("group").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "group").first()["group"])
    inside = grouped.where(F.col("group") == largest).select("id")
    outside = materialize(grouped.where(F.col("group") != largest))

    few = outside.count() <= FEW_VERTICES
    left = links.where(F.col("a") != F.col("b"))
    for end in "ab":
        side = outside.select(F.col("id").alias(end), F.col("group").alias(f"group_{end}"))
        left = left.join(F.broadcast(side) if few else side, end, "left")
    left = left.where("group_a IS NOT NULL OR group_b IS NOT NULL").select(
        F.coalesce("group_a", F.lit(largest)).alias("a"), F.coalesce("group_b", F.lit(largest)).alias("b"))
    joined = materialize(connected_components(left).withColumnRenamed("id", "group"))
    home = joined.where(F.col("group") == largest).first()
    home = home["component"] if home else largest
    outside = materialize(outside.join(joined, "group", "left").select("id", F.coalesce("component", "group").alias("group")))

    # The largest component's name and size are constants, so its vertices meet in no task.
    inside = inside.unionByName(outside.where(F.col("group") == home).select("id"))
    name, size = inside.agg(F.min("id"), F.count(F.lit(1))).first()
    others = outside.where(F.col("group") != home)
    sizes = others.groupBy("group").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("component_size"))
    return inside.select("id", F.lit(name).alias("component"), F.lit(size).cast("bigint").alias("component_size")).unionByName(
        others.join(sizes, "group").select("id", "component", "component_size"))


# ---------------------------------------------------------------------------
# Breadth-first search
# ---------------------------------------------------------------------------

def bfs_distances(adj: DataFrame, source: str) -> DataFrame:
    """(id, distance) of every vertex reachable from ``source``."""
    spark = adj.sparkSession
    visited = local_frame(spark, [(source, 0)], "id string, distance int")
    frontier = visited.select("id")
    for d in count(1):
        nxt = (frontier.join(adj, "id").select(F.col("nbr").alias("id")).distinct()
               .join(visited.select("id"), "id", "left_anti"))
        nxt = materialize(nxt)
        if nxt.isEmpty():
            break
        visited = materialize(visited.unionByName(nxt.withColumn("distance", F.lit(d))))
        frontier = nxt
    return visited


def shortest_path_counts(adj: DataFrame, source: str) -> DataFrame:
    """(id, distance, paths): how many shortest paths lead from ``source`` to each reachable vertex.

    A level's counts are the sums over the level before it. They are added up as
    decimals, so a count that does not fit a bigint is noticed and ends the job.
    """
    reached = local_frame(adj.sparkSession, [(source, 0, 1)], "id string, distance int, paths bigint")
    frontier = reached
    paths = F.sum(F.col("paths").cast("decimal(38,0)"))
    most = F.lit(2 ** 63 - 1).cast("decimal(38,0)")
    for d in count(1):
        level = frontier.join(adj, "id").groupBy(F.col("nbr").alias("id")).agg(paths.alias("paths"))
        level = level.join(reached.select("id"), "id", "left_anti").select(
            "id", F.lit(d).alias("distance"),
            F.when(F.col("paths") <= most, F.col("paths").cast("bigint")).otherwise(
                F.raise_error(F.concat(F.lit("too many shortest paths to "), F.col("id"))).cast("bigint")).alias("paths"))
        frontier = materialize(level)
        if frontier.isEmpty():
            return reached
        reached = materialize(reached.unionByName(frontier))


# ---------------------------------------------------------------------------
# PageRank (undirected, no dangling vertices since every vertex has a link)
# ---------------------------------------------------------------------------

def pagerank(adj: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """(id, rank) fixed point of rank(v) = (1-d)/N + d * sum rank(u)/deg(u) over neighbours.

    Iterates until the largest relative change of a rank is below ``tol``; the
    error is then at most about tol * d / (1 - d) relative.
    """
    parts = int(adj.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deg = materialize(adj.groupBy("id").agg(F.count(F.lit(1)).alias("deg")))
    n = deg.count()
    # Links and ranks share one hash layout on id, so each round's join reads
    # the links in place; only the contributions are shuffled.
    edges = materialize(adj.join(deg, "id").repartition(parts, "id"))
    total_deg = deg.agg(F.sum("deg")).first()[0]
    # Start from the undamped stationary distribution (proportional to degree).
    ranks = materialize(deg.select("id", (F.col("deg") / F.lit(float(total_deg))).alias("rank"))
                        .repartition(parts, "id"))
    base = (1.0 - damping) / n
    while True:
        contrib = edges.join(ranks, "id").select(
            F.col("nbr").alias("id"), (F.col("rank") / F.col("deg")).alias("c"))
        new = contrib.groupBy("id").agg((F.lit(base) + F.lit(damping) * F.sum("c")).alias("rank"))
        # Each new rank carries its relative change, so one pass gives both.
        new = new.repartition(parts, "id").join(ranks.withColumnRenamed("rank", "old"), "id").select(
            "id", "rank", (F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change"))
        new = materialize(new)
        change = new.agg(F.max("change")).first()[0]
        ranks = new.select("id", "rank")
        if change is None or change < tol:
            break
    return ranks


# ---------------------------------------------------------------------------
# k-core decomposition by iterated neighbour h-index (Lu et al., Nature
# Communications 7, 2016): estimates start at the degree and converge to the
# core number.
# ---------------------------------------------------------------------------

FEW_CHANGES = 100_000  # so many changed estimates are sent to every task


def core_numbers(adj: DataFrame) -> DataFrame:
    """(id, core) of every vertex.

    A large graph can take hundreds of rounds, most of which lower few estimates.
    Such a round looks only at vertices next to a change that crossed their own
    estimate. Links and estimates share one layout by vertex number and stay in
    place; lowered estimates are kept apart until they are many.
    """
    parts = int(adj.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = materialize(adj.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("core"))
                      .withColumn("n", F.monotonically_increasing_id()))
    links = (adj.join(ids.select("id", F.col("n").alias("a")), "id")
             .join(ids.select(F.col("id").alias("nbr"), F.col("n").alias("b")), "nbr")
             .select("a", "b").repartition(parts, "a").sortWithinPartitions("a").persist())
    settled = materialize(ids.select("n", "core").repartition(parts, "n").sortWithinPartitions("n"))
    est, lowered, changes = settled, None, None
    while True:
        near = links
        if changes is not None:
            crossed = F.broadcast(changes.select(F.col("n").alias("b"), F.col("core").alias("low"), "was"))
            touched = links.join(crossed, "b").groupBy("a").agg(F.min("low").alias("low"), F.max("was").alias("was"))
            touched = touched.join(est.withColumnRenamed("n", "a"), "a").where("core > low AND core <= was")
            near = links.join(touched.select("a"), "a")
        # Per vertex, one row per distinct neighbour estimate, then the h-index.
        cnt = near.join(est.select(F.col("n").alias("b"), F.col("core").alias("e")), "b").groupBy("a", "e").agg(
            F.count(F.lit(1)).alias("k"))
        w = Window.partitionBy("a").orderBy(F.col("e").desc()).rowsBetween(Window.unboundedPreceding, 0)
        h = cnt.withColumn("atleast", F.sum("k").over(w)).groupBy(F.col("a").alias("n")).agg(
            F.max(F.least(F.col("e"), F.col("atleast"))).cast("int").alias("h"))
        changes = materialize(est.join(h, "n").where("h < core").select(
            "n", F.col("h").alias("core"), F.col("core").alias("was")))
        changed = changes.count()
        if changed == 0:
            break
        newer = changes.select("n", F.col("core").alias("newer"))
        if lowered is not None:
            newer = lowered.unionByName(newer).groupBy("n").agg(F.min("newer").alias("newer"))
        if changed <= FEW_CHANGES:
            newer = materialize(newer)
        if changed > FEW_CHANGES or newer.count() > FEW_CHANGES:
            settled = materialize(settled.join(newer, "n", "left").select("n", F.least("core", "newer").alias("core")))
            est, lowered = settled, None
        else:
            est = settled.join(F.broadcast(newer), "n", "left").select("n", F.least("core", "newer").alias("core"))
            lowered = newer
        if changed > FEW_CHANGES:
            changes = None
    links.unpersist()
    return materialize(ids.select("id", "n").join(est, "n").select("id", "core"))


# ---------------------------------------------------------------------------
# Synchronous label propagation
# ---------------------------------------------------------------------------

def label_propagation(adj: DataFrame, rounds: int = 10) -> DataFrame:
    """(id, label) after ``rounds`` synchronous rounds; ties go to the smallest label."""
    labels = materialize(adj.select("id").distinct().withColumn("label", F.col("id")))
    for _ in range(rounds):
        seen = adj.join(labels.select(F.col("id").alias("nbr"), "label"), "nbr")
        votes = seen.groupBy("id", "label").agg(F.count(F.lit(1)).alias("k"))
        best = votes.groupBy("id").agg(
            F.min_by("label", F.struct((-F.col("k")).alias("nk"), F.col("label"))).alias("label"))
        labels = materialize(best)
    return labels


# ---------------------------------------------------------------------------
# Triangles: each link is oriented from the lower to the higher (degree, id)
# endpoint, so a vertex only pairs its higher-ranked neighbours; a hub has few
# of those. Every triangle is found once, at its lowest-ranked vertex.
# ---------------------------------------------------------------------------

def triangles(links: DataFrame) -> DataFrame:
    """(u, v, w) for every triangle, with u its lowest-ranked vertex."""
    adj = links.select(F.inline(F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("nbr")),
        F.struct(F.col("b").alias("id"), F.col("a").alias("nbr")))))
    deg = adj.groupBy("id").agg(F.count(F.lit(1)).alias("d"))
    ranked = (links.join(deg.select(F.col("id").alias("a"), F.col("d").alias("da")), "a")
              .join(deg.select(F.col("id").alias("b"), F.col("d").alias("db")), "b"))
    a_low = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = materialize(ranked.select(F.when(a_low, F.col("a")).otherwise(F.col("b")).alias("u"),
                                         F.when(a_low, F.col("b")).otherwise(F.col("a")).alias("v")))
    o1, o2 = oriented.alias("o1"), oriented.alias("o2")
    wedges = o1.join(o2, (F.col("o1.u") == F.col("o2.u")) & (F.col("o1.v") < F.col("o2.v"))).select(
        F.col("o1.u").alias("u"), F.col("o1.v").alias("v"), F.col("o2.v").alias("w"))
    return wedges.join(links, (F.col("v") == F.col("a")) & (F.col("w") == F.col("b"))).select("u", "v", "w")


# ---------------------------------------------------------------------------
# Pointer jumping over parent links (reply chains)
# ---------------------------------------------------------------------------

def chain_roots(parents: DataFrame) -> DataFrame:
    """Follow single-parent chains to a terminal.

    ``parents`` has one row per node: (node, target, terminal, dist, ok) where
    ``terminal`` says the target ends the chain, ``dist`` is 1 and ``ok`` is
    false for nodes that can never resolve. Returns (node, root, depth) with
    nulls for nodes whose chain breaks, branches or cycles. Each round doubles
    the distance a pending node looks ahead; a pending node whose distance
    exceeds the number of nodes is on a cycle.
    """
    n = parents.count()
    # A union has the partitions of both sides, which would add up over the rounds.
    tasks = int(parents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    state = materialize(parents.select(
        "node", "target", F.col("terminal").alias("done"), F.col("dist").cast("bigint").alias("dist"),
        F.col("ok")))
    while True:
        pending = state.where(F.col("ok") & ~F.col("done"))
        if pending.isEmpty():
            break
        look = state.select(F.col("node").alias("target"), F.col("target").alias("t2"),
                            F.col("done").alias("d2"), F.col("dist").alias("dist2"), F.col("ok").alias("ok2"))
        stepped = pending.join(look, "target", "left").select(
            "node",
            F.coalesce("t2", "target").alias("target"),
            F.coalesce("d2", F.lit(False)).alias("done"),
            (F.col("dist") + F.coalesce("dist2", F.lit(0))).alias("dist"),
            (F.coalesce("ok2", F.lit(False))
             & ((F.col("dist") + F.coalesce("dist2", F.lit(0))) <= F.lit(n))).alias("ok"))
        settled = state.where(~F.col("ok") | F.col("done"))
        state = materialize(settled.unionByName(stepped).coalesce(tasks))
    ok = F.col("ok") & F.col("done")
    return state.select("node", F.when(ok, F.col("target")).alias("root"),
                        F.when(ok, F.col("dist")).alias("depth"))


# ---------------------------------------------------------------------------
# Transitive closure with shortest distances (breadth-first, semi-naive)
# ---------------------------------------------------------------------------

def ancestor_closure(parent: DataFrame, include_self: bool = False) -> DataFrame:
    """(node, ancestor, distance) for every ancestor reachable by parent steps.

    ``parent`` has columns (node, parent). A node is never its own ancestor
    (cycles included) unless ``include_self`` adds (node, node, 0) rows.
    """
    step = parent.where(F.col("node") != F.col("parent")).distinct()
    step = materialize(step)
    closure = materialize(step.select("node", F.col("parent").alias("ancestor"), F.lit(1).alias("distance")))
    frontier = closure
    for d in count(2):
        nxt = (frontier.join(step.select(F.col("node").alias("ancestor"), F.col("parent").alias("up")), "ancestor")
               .select("node", F.col("up").alias("ancestor"))
               .where(F.col("node") != F.col("ancestor")).distinct()
               .join(closure.select("node", "ancestor"), ["node", "ancestor"], "left_anti"))
        nxt = materialize(nxt.withColumn("distance", F.lit(d)))
        if nxt.isEmpty():
            break
        closure = materialize(closure.unionByName(nxt))
        frontier = nxt
    if include_self:
        nodes = step.select("node").unionByName(step.select(F.col("parent").alias("node"))).distinct()
        closure = closure.unionByName(nodes.select("node", F.col("node").alias("ancestor"),
                                                   F.lit(0).alias("distance")))
    return closure
