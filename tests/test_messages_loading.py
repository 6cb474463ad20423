"""Message feeds, interaction counts, forum timelines, vertex numbers and the load split against plain SQL."""

import pytest
from conftest import  duck_rows

from graphprep.operators import graph as operators
from graphprep.operators.graph import shortest_path_counts
from graphprep.plans import graph, messages
from graphprep.plans.common import knows_links_sql


def plain_paths(links, source):
    near = {}
    for a, b in links:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    found, level, d = {source: (0, 1)}, {source: 1}, 0
    while level:
        d, following = d + 1, {}
        for v, n in level.items():
            for w in near.get(v, []):
                if w not in found:
                    following[w] = following.get(w, 0) + n
        found |= {w: (d, n) for w, n in following.items()}
        level = following
    return found


@pytest.mark.parametrize("data", ["small", "odd"])
def test_shortest_path_counts_match_a_plain_search(spark, request, data):
    folder = request.getfixturevalue(data)
    links = duck_rows(knows_links_sql(), folder)
    rows = graph.knows_shortest_path_counts(spark, folder).collect()
    source = next(r["person_id"] for r in rows if r["distance"] == 0)
    assert {r["person_id"]: (r["distance"], r["paths"]) for r in rows} == plain_paths(links, source)
    lonely = graph.knows_shortest_path_counts(spark, folder, "no such person").collect()
    assert [tuple(r) for r in lonely] == [("no such person", 0, 1)]


def test_too_many_paths_end_the_job(spark, monkeypatch):
    """Two ways lead from s to t, made up for the test; with 2 ** 62 paths to s their sum does not fit."""
    links = [("s", "a"), ("s", "b"), ("a", "t"), ("b", "t")]
    adj = spark.createDataFrame(links + [(b, a) for a, b in links], "id string, nbr string")
    assert shortest_path_counts(adj, "s").where("id = 't'").first()["paths"] == 2
    make = operators.local_frame
    monkeypatch.setattr(operators, "local_frame", lambda s, _, schema: make(s, [("s", 0, 2 ** 62)], schema))
    with pytest.raises(Exception, match="too many shortest paths"):
        shortest_path_counts(adj, "s")
