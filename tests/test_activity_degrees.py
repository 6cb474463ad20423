"""Activity and degree jobs against DuckDB SQL; sketches against exact counts."""

import math

import pytest

from conftest import compare_with_sql, duck_rows
from graphprep.plans import activity, degrees
from graphprep.plans.common import typed_edges_sql

EXACT = [
    (activity, "likes_per_message", activity.LIKES_PER_MESSAGE_SQL),
    (activity, "top_liked_posts", activity.TOP_LIKED_POSTS_SQL),
    (activity, "likes_received_per_creator", activity.LIKES_RECEIVED_PER_CREATOR_SQL),
    (activity, "person_like_activity_monthly", activity.PERSON_LIKE_ACTIVITY_MONTHLY_SQL),
    (activity, "forum_membership_monthly", activity.FORUM_MEMBERSHIP_MONTHLY_SQL),
    (activity, "forum_summary", activity.FORUM_SUMMARY_SQL),
    (activity, "tag_popularity", activity.TAG_POPULARITY_SQL),
    (activity, "tag_cooccurrence", activity.TAG_COOCCURRENCE_SQL),
    (activity, "message_reply_counts", activity.MESSAGE_REPLY_COUNTS_SQL),
    (activity, "organisation_cohorts", activity.ORGANISATION_COHORTS_SQL),
    (degrees, "vertex_degrees", degrees.VERTEX_DEGREES_SQL),
    (degrees, "knows_degree", degrees.KNOWS_DEGREE_SQL),
    (degrees, "knows_degree_distribution", degrees.KNOWS_DEGREE_DISTRIBUTION_SQL),
    (degrees, "adjacency_lists", degrees.ADJACENCY_LISTS_SQL),
    (degrees, "knows_neighbour_lists", degrees.KNOWS_NEIGHBOUR_LISTS_SQL),
    (degrees, "knows_distinct_pairs", degrees.KNOWS_DISTINCT_PAIRS_SQL),
    (degrees, "knows_reciprocal_pairs", degrees.KNOWS_RECIPROCAL_PAIRS_SQL),
    (degrees, "knows_growth_monthly", degrees.KNOWS_GROWTH_MONTHLY_SQL),
    (degrees, "heavy_hitter_vertices", degrees.HEAVY_HITTER_VERTICES_SQL),
]


@pytest.mark.parametrize("module,name,sql", EXACT, ids=[e[1] for e in EXACT])
def test_matches_sql(spark, medium, module, name, sql):
    compare_with_sql(getattr(module, name)(spark, medium), sql, medium)


@pytest.mark.parametrize("module,name,sql", EXACT, ids=[e[1] for e in EXACT])
def test_odd_matches_sql(spark, odd, module, name, sql):
    compare_with_sql(getattr(module, name)(spark, odd), sql, odd)


def test_approx_distinct_likers_error(spark, medium):
    exact = {(r[0], r[1]): r[3] for r in duck_rows(activity.LIKES_PER_MESSAGE_SQL, medium)}
    est = {(r.edge_type, r.message_id): r.likers_estimate
           for r in activity.approx_distinct_likers(spark, medium).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n
        if n <= 100:
            assert round(est[key]) == n


def test_approx_distinct_vertices_error(spark, medium):
    sql = f"""
    WITH e AS ({typed_edges_sql()})
    SELECT label, count(DISTINCT id), count(*) FROM (
      SELECT c.source_label AS label, src AS id FROM e JOIN edge_catalog c USING (edge_type)
      UNION ALL SELECT c.destination_label, dst FROM e JOIN edge_catalog c USING (edge_type)) x GROUP BY label"""
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(sql, medium)}
    got = {r.label: (r.vertices_estimate, r.edges) for r in degrees.approx_distinct_vertices(spark, medium).collect()}
    assert got.keys() == exact.keys()
    for label, (n, edges) in exact.items():
        assert abs(got[label][0] - n) <= 0.02 * n
        assert got[label][1] == edges


def test_degree_quantiles_rank_bounds(spark, medium):
    sql = f"""
    WITH e AS ({typed_edges_sql()})
    SELECT edge_type, 'out', list(d ORDER BY d) FROM (SELECT edge_type, src, count(*) d FROM e GROUP BY ALL) x GROUP BY edge_type
    UNION ALL
    SELECT edge_type, 'in', list(d ORDER BY d) FROM (SELECT edge_type, dst, count(*) d FROM e GROUP BY ALL) y GROUP BY edge_type"""
    lists = {(r[0], r[1]): r[2] for r in duck_rows(sql, medium)}
    rows = degrees.approx_degree_quantiles(spark, medium).collect()
    assert len(rows) == 5 * len(lists)
    for r in rows:
        vals = lists[(r.edge_type, r.side)]
        n = len(vals)
        if r.q == 1.0:
            assert r.value == vals[-1]
            continue
        target = math.ceil(r.q * n)
        lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
        assert r.value in vals[lo - 1:hi]


def test_edge_sample_is_uniform_subset_and_stable(spark, medium):
    a = degrees.edge_sample_per_type(spark, medium, k=1000, seed=7)
    b = degrees.edge_sample_per_type(spark, medium, k=1000, seed=7)
    rows = a.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    sql = f"SELECT edge_type, file_name, line_no, src, dst, property FROM ({typed_edges_sql(origin=True)}) e"
    good = {tuple(r) for r in duck_rows(sql, medium)}
    counts = {}
    for r in good:
        counts[r[0]] = counts.get(r[0], 0) + 1
    keys = [(r.file_name, r.line_no) for r in rows]
    assert len(set(keys)) == len(keys)
    for r in rows:
        assert tuple(r) in good
    per = {}
    for r in rows:
        per[r.edge_type] = per.get(r.edge_type, 0) + 1
    assert per == {t: min(1000, n) for t, n in counts.items()}
