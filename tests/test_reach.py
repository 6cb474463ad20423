"""Two-hop reach and friend recommendations against brute force, with thresholds that force hubs."""

from collections import defaultdict

import pytest

from conftest import duck_rows
from graphprep.plans import graph
from graphprep.plans.common import knows_links_sql


def _adj(dataset_dir):
    adj = defaultdict(set)
    for a, b in duck_rows(knows_links_sql(), dataset_dir):
        adj[a].add(b)
        adj[b].add(a)
    return adj


@pytest.mark.parametrize("theta", [None, 5, 12])
def test_two_hop_exact(spark, small, theta):
    adj = _adj(small)
    expect = {}
    for v in adj:
        reach = set(adj[v])
        for u in adj[v]:
            reach |= adj[u]
        reach.discard(v)
        expect[v] = (len(adj[v]), len(reach))
    got = {r.person_id: (r.one_hop, r.two_hop) for r in graph.two_hop_reach(spark, small, theta).collect()}
    assert got == expect


def test_two_hop_estimate(spark, medium):
    adj = _adj(medium)
    exact = {}
    for v in adj:
        reach = set(adj[v])
        for u in adj[v]:
            reach |= adj[u]
        reach.discard(v)
        exact[v] = len(reach)
    got = {r.person_id: r.two_hop_estimate for r in graph.approx_two_hop_reach(spark, medium).collect()}
    assert got.keys() == exact.keys()
    errs = [abs(got[v] - n) / n for v, n in exact.items()]
    assert max(errs) <= 0.05
    assert sum(1 for e in errs if e <= 0.02) >= 0.95 * len(errs)


@pytest.mark.parametrize("theta", [None, 5, 12])
def test_friend_recommendations(spark, small, theta):
    adj = _adj(small)
    expect = set()
    for p in adj:
        common = defaultdict(int)
        for u in adj[p]:
            for q in adj[u]:
                if q != p and q not in adj[p]:
                    common[q] += 1
        best = sorted(common.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for i, (q, c) in enumerate(best, 1):
            expect.add((p, i, q, c))
    got = {tuple(r) for r in graph.friend_recommendations(spark, small, theta=theta).collect()}
    assert got == expect
