"""Graph jobs against DuckDB SQL or brute-force Python versions on the same links."""

from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from conftest import compare_with_sql, duck_rows
from graphprep.operators import graph as operators
from graphprep.plans import graph
from graphprep.plans.common import knows_links_sql, typed_edges_sql
from graphprep.session import materialize


def _adj(dataset_dir):
    adj = defaultdict(set)
    for a, b in duck_rows(knows_links_sql(), dataset_dir):
        adj[a].add(b)
        adj[b].add(a)
    return adj


@pytest.mark.parametrize("name,sql", [
    ("knows_triangle_count", graph.KNOWS_TRIANGLE_COUNT_SQL),
    ("mutual_friend_counts", graph.MUTUAL_FRIEND_COUNTS_SQL),
    ("tagclass_ancestors", graph.TAGCLASS_ANCESTORS_SQL),
    ("persons_per_place", graph.PERSONS_PER_PLACE_SQL),
])
def test_matches_sql(spark, small, name, sql):
    compare_with_sql(getattr(graph, name)(spark, small), sql, small)


def test_connected_components(spark, small):
    ids = {r[0] for r in duck_rows(
        f"SELECT src FROM ({typed_edges_sql(['person_knows_person'])}) k UNION SELECT dst FROM ({typed_edges_sql(['person_knows_person'])}) k2",
        small)}
    adj = _adj(small)
    comp = {}
    for s in sorted(ids):
        if s in comp:
            continue
        seen, q = {s}, deque([s])
        while q:
            x = q.popleft()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    q.append(y)
        m = min(seen)
        for x in seen:
            comp[x] = (m, len(seen))
    got = {r.person_id: (r.component_id, r.component_size)
           for r in graph.knows_connected_components(spark, small).collect()}
    assert got == comp


def test_bfs(spark, small):
    adj = _adj(small)
    src = sorted(adj, key=lambda x: (-len(adj[x]), x))[0]
    dist = {src: 0}
    q = deque([src])
    while q:
        x = q.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    got = {r.person_id: r.distance for r in graph.knows_bfs_distances(spark, small).collect()}
    assert got == dist


def test_pagerank(spark, small):
    adj = _adj(small)
    n = len(adj)
    r = {v: 1.0 / n for v in adj}
    for _ in range(1000):
        r = {v: 0.15 / n + 0.85 * sum(r[u] / len(adj[u]) for u in adj[v]) for v in adj}
    got = {x.person_id: x.rank for x in graph.knows_pagerank(spark, small).collect()}
    assert got.keys() == r.keys()
    for v in r:
        assert abs(got[v] - r[v]) <= 1e-4 * r[v]


def test_k_core(spark, small):
    adj = {k: set(v) for k, v in _adj(small).items()}
    core, deg = {}, {v: len(n) for v, n in adj.items()}
    alive = set(adj)
    k = 0
    while alive:
        k = max(k, min(deg[v] for v in alive))
        drop = [v for v in alive if deg[v] <= k]
        while drop:
            v = drop.pop()
            if v not in alive:
                continue
            alive.discard(v)
            core[v] = k
            for u in adj[v]:
                if u in alive:
                    deg[u] -= 1
                    if deg[u] <= k:
                        drop.append(u)
    got = {r.person_id: r.core for r in graph.knows_k_core(spark, small).collect()}
    assert got == core


def test_label_propagation(spark, small):
    adj = _adj(small)
    lab = {v: v for v in adj}
    for _ in range(10):
        new = {}
        for v in adj:
            c = Counter(lab[u] for u in adj[v])
            best = max(c.values())
            new[v] = min(x for x, k in c.items() if k == best)
        lab = new
    size = Counter(lab.values())
    got = {r.person_id: (r.label, r.community_size) for r in graph.knows_label_propagation(spark, small).collect()}
    assert got == {v: (lab[v], size[lab[v]]) for v in lab}


def test_clustering(spark, small):
    adj = _adj(small)
    rows = graph.knows_clustering_coefficient(spark, small).collect()
    coeffs = []
    for r in rows:
        nb = sorted(adj[r.person_id])
        t = sum(1 for i in range(len(nb)) for j in range(i + 1, len(nb)) if nb[j] in adj[nb[i]])
        assert (r.degree, r.triangles) == (len(nb), t)
        if len(nb) >= 2:
            assert abs(r.coefficient - 2 * t / (len(nb) * (len(nb) - 1))) < 1e-12
            coeffs.append(r.coefficient)
        else:
            assert r.coefficient is None
    assert abs(rows[0].average - sum(coeffs) / len(coeffs)) < 1e-12


def _roots(dataset_dir):
    rows = duck_rows(f"SELECT DISTINCT edge_type, src, dst FROM ({typed_edges_sql(['comment_replyOf_post', 'comment_replyOf_comment'])}) e",
                     dataset_dir)
    parents = defaultdict(set)
    for t, s, d in rows:
        parents[s].add((t, d))
    out = {}

    def resolve(c, seen):
        if c in out:
            return out[c]
        if c not in parents or len(parents[c]) != 1 or c in seen:
            return (None, None)
        t, d = next(iter(parents[c]))
        if t == "comment_replyOf_post":
            return (d, 1)
        root, depth = resolve(d, seen | {c})
        return (root, depth + 1) if root is not None else (None, None)

    for c in parents:
        out[c] = resolve(c, frozenset())
    return out


def test_thread_roots_and_sizes(spark, medium):
    expect = _roots(medium)
    got = {r.comment_id: (r.root_post_id, r.depth) for r in graph.comment_thread_roots(spark, medium).collect()}
    assert got == expect
    sizes = defaultdict(list)
    for root, depth in expect.values():
        if root is not None:
            sizes[root].append(depth)
    got_sizes = {r.post_id: (r.comments, r.max_depth, r.direct_replies) for r in graph.thread_sizes(spark, medium).collect()}
    assert got_sizes == {p: (len(d), max(d), sum(1 for x in d if x == 1)) for p, d in sizes.items()}


def test_graph_components_all_types(spark, small):
    rows = duck_rows(f"""SELECT c.source_label, e.src, c.destination_label, e.dst FROM ({typed_edges_sql()}) e
                         JOIN edge_catalog c USING (edge_type)""", small)
    adj = defaultdict(set)
    for sl, s, dl, d in rows:
        adj[(sl, s)].add((dl, d))
        adj[(dl, d)].add((sl, s))
    comp = {}
    for v in adj:
        if v in comp:
            continue
        seen, q = {v}, deque([v])
        while q:
            x = q.popleft()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    q.append(y)
        m = min(seen)
        for x in seen:
            comp[x] = (m, len(seen))
    got = {(r.label, r.vertex_id): ((r.component_label, r.component_id), r.component_size)
           for r in graph.graph_components_all_types(spark, small).collect()}
    assert got == comp


@pytest.mark.parametrize("few", [5, 100_000])
def test_core_numbers_that_take_many_rounds(spark, monkeypatch, few):
    monkeypatch.setattr(operators, "FEW_CHANGES", few)
    # A path that ends in a clique is lowered one vertex a round.
    pairs = {(i, i + 1) for i in range(12)} | {(i, j) for i in range(10, 16) for j in range(i + 1, 16)}
    adj = spark.createDataFrame([(str(x), str(y)) for p in pairs for x, y in (p, p[::-1])], "id string, nbr string")
    got = {r.id: r.core for r in operators.core_numbers(adj).collect()}
    assert got == {str(i): 5 if i >= 10 else 1 for i in range(16)}


def test_size_estimate_stays_real_over_many_joins(spark):
    rows = materialize(spark.range(10).withColumn("v", F.lit(1)))
    for _ in range(12):
        rows = materialize(rows.join(rows.select("id", F.col("v").alias("w")), "id").select("id", (F.col("v") + F.col("w")).alias("v")))
    assert rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2 ** 250
    assert {r.v for r in rows.collect()} == {2 ** 12}
