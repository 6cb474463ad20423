"""Shared inputs of the jobs: parsed edges and the knows graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphprep.catalog import KNOWS
from graphprep.operators.edges import parse_edges, undirected_links
from graphprep.sources import tables


def edges_of(spark: SparkSession, dataset_dir: str, types=None, keep_origin: bool = False) -> DataFrame:
    """Well-formed edges of ``types`` (all catalog types when None)."""
    cat = tables.catalog(spark, dataset_dir)
    if types is not None:
        cat = cat.subset(list(types))
    return parse_edges(tables.edge_lines(spark, dataset_dir), cat, keep_origin)


def knows_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Well-formed knows lines as stored: src, dst, property."""
    return edges_of(spark, dataset_dir, [KNOWS]).select("src", "dst", "property")


def knows_links(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The undirected knows graph: one row (a, b), a < b, per linked pair of different ids."""
    return undirected_links(knows_lines(spark, dataset_dir))


def typed_edges_sql(types: list[str] | None = None, origin: bool = False) -> str:
    """DuckDB SQL of the well-formed edges of ``types``, used by the tests."""
    where = ""
    if types is not None:
        where = "AND c.edge_type IN (" + ", ".join(f"'{t}'" for t in types) + ")"
    extra = ", l.file_name, l.line_no" if origin else ""
    return f"""
SELECT c.edge_type, string_split(l.line, '|')[1] AS src, string_split(l.line, '|')[2] AS dst,
       CASE WHEN len(string_split(c.header, '|')) >= 3 THEN string_split(l.line, '|')[3] END AS property{extra}
FROM edge_lines l
JOIN edge_catalog c ON c.edge_type = regexp_extract(l.file_name, '^(.+)_[0-9]+_[0-9]+\\.csv$', 1)
WHERE regexp_matches(l.line, '^[0-9]')
  AND len(string_split(l.line, '|')) = len(string_split(c.header, '|'))
  AND string_split(l.line, '|')[2] <> '' {where}"""


def knows_links_sql() -> str:
    """DuckDB SQL of the undirected knows graph (a < b)."""
    return f"""
SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b
FROM ({typed_edges_sql(['person_knows_person'])}) k WHERE src <> dst"""


def lit_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)

