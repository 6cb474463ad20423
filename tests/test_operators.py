"""Building blocks: line numbers of text shards, header filtering, field projection, layout order."""

import os
import tempfile

from pyspark.sql import functions as F

from graphprep.operators import edges as E
from graphprep.plans.common import edges_of
from graphprep.sources import tables


def test_header_filter_and_projection(spark, odd):
    lines = tables.edge_lines(spark, odd)
    cat = tables.catalog(spark, odd)
    data = E.filter_header_rows(lines)
    assert data.where(~F.col("line").rlike("^[0-9]")).count() == 0
    proj = E.project_edge_fields(lines, cat)
    good = proj.where("well_formed").drop("well_formed")
    parsed = E.parse_edges(lines, cat, keep_origin=True)
    assert good.exceptAll(parsed).count() == 0 and parsed.exceptAll(good).count() == 0


def test_cluster_by_vertex_reads_in_byte_order(spark, small):
    e = edges_of(spark, small, ["person_likes_post", "person_likes_comment"])
    rows = [(r.edge_type, r.src, r.dst, r.property) for r in E.cluster_by_vertex(e).collect()]
    keys = [tuple(x.encode() for x in r) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == e.count()


def test_reverse_twice_is_identity_and_symmetrize_doubles(spark, small):
    e = edges_of(spark, small, ["person_knows_person"])
    twice = E.reverse_edges(E.reverse_edges(e))
    assert twice.exceptAll(e).count() == 0 and e.exceptAll(twice).count() == 0
    both = E.symmetrize_edges(e)
    assert both.count() == 2 * e.count()
    assert both.exceptAll(E.reverse_edges(both)).count() == 0


def test_symmetrize_scans_once(spark, small):
    e = edges_of(spark, small, ["person_knows_person"])
    plan = E.symmetrize_edges(e)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_shard_name_filter_reaches_the_scan(spark, small):
    e = edges_of(spark, small, ["person_likes_post"])
    plan = e._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(file_name,person_likes_post_)" in plan
    assert "line_no" not in plan.split("ReadSchema:")[1].split("\n")[0]
