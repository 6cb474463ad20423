"""Components of graphs with hubs: all paths of the search give the labels of a plain union-find."""

import random

import pytest

from graphprep.operators import graph as G


def _plain(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a  # the smaller id stays root
    members = {}
    for x in list(parent):
        members.setdefault(root(x), []).append(x)
    return {x: (r, len(xs)) for r, xs in members.items() for x in xs}


@pytest.mark.parametrize("hubs, few", [(20_000, 500_000), (3, 500_000), (3, 0)])
def test_components_around_hubs(spark, monkeypatch, hubs, few):
    monkeypatch.setattr(G, "HUBS", hubs)
    monkeypatch.setattr(G, "FEW_VERTICES", few)
    rnd = random.Random(5)
    links = [(str(rnd.randrange(300)), str(rnd.randrange(300))) for _ in range(140)]
    links += [("hub", f"leaf{i}") for i in range(50)] + [("leaf7", "tail1"), ("tail1", "tail2"), ("alone", "alone")]
    got = G.components_around_hubs(spark.createDataFrame(links, "a string, b string")).collect()
    assert {r.id: (r.component, r.component_size) for r in got} == _plain(links)
    assert len(got) == len({r.id for r in got})


def test_rounds_leave_out_the_largest_component(spark, monkeypatch):
    seen, search = [], G.connected_components
    monkeypatch.setattr(G, "connected_components", lambda links, *more: seen.append(links.count()) or search(links, *more))
    monkeypatch.setattr(G, "HUBS", 2)
    links = [("hub", f"leaf{i}") for i in range(3000)] + [("leaf1", "tail"), ("x", "y")]
    rows = G.components_around_hubs(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(rows) == 3004 and max(r.component_size for r in rows) == 3002
    assert sum(seen) < 10


def test_no_links(spark):
    assert G.components_around_hubs(spark.createDataFrame([], "a string, b string")).collect() == []
