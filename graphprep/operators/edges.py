"""Edge operators: parse and validate shard lines, reverse, symmetrize, order.

An edge frame has the columns ``edge_type, src, dst, property`` (all text,
``property`` null for types without one) and usually ``file_name, line_no``
of the line it came from.

Line rules, applied to ``edge_lines`` rows of known types:

* a *data line* starts with an ASCII digit; everything else (headers, blank
  lines, ``u12``, `` 12``, ``-5``) is skipped;
* a data line is *well-formed* when, split at every ``|``, it has exactly as
  many fields as its type's header and a non-empty destination;
* values are never trimmed, cast or re-cased; an empty last property stays ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphprep.catalog import EdgeCatalog
from graphprep.functions.text import field, fields, is_data_line, shard_table
from graphprep.session import local_frame, materialize

EDGE_COLUMNS = ["edge_type", "src", "dst", "property"]

# Quarantine reasons, in the order the tests are applied.
REASONS = ("unknown_type", "header", "blank", "not_data", "field_count", "empty_destination")


# Largest number of shard files whose type table is broadcast to every task.
MAX_BROADCAST_FILES = 200_000


def shard_types(lines: DataFrame, catalog: EdgeCatalog) -> DataFrame | None:
    """One row per shard file: file_name, edge_type (null if unknown), _width.

    The shard-name rule runs once per file instead of once per line. The table
    is brought to the driver (at most MAX_BROADCAST_FILES rows, checked) and
    broadcast as a local relation, so the optimizer cannot copy the name rule
    back onto every line. Returns None when there are more files than that;
    callers then evaluate the rule per line.
    """
    t = shard_table("file_name")
    known = t.isin(catalog.types) if len(catalog) else F.lit(False)
    files = (lines.select("file_name").distinct()
             .select("file_name", F.when(known, t).alias("edge_type"))
             .limit(MAX_BROADCAST_FILES + 1).collect())
    if len(files) > MAX_BROADCAST_FILES:
        return None
    rows = [(f.file_name, f.edge_type,
             catalog[f.edge_type].field_count if f.edge_type is not None else None)
            for f in files]
    return local_frame(lines.sparkSession, rows, "file_name string, edge_type string, _width int")


def _typed(lines: DataFrame, catalog: EdgeCatalog, prune: bool) -> DataFrame:
    """Attach edge_type (null for names outside the catalog), its field count and the split fields."""
    if prune:
        # A prefix test on the file name reaches the Parquet scan; the exact
        # shard-name rule then decides the type.
        lines = lines.where(catalog.file_filter(F.col("file_name")))
    # A stream cannot be collected: type every line on its own there.
    types = None if lines.isStreaming else shard_types(lines, catalog)
    if types is not None:
        # Bounded by MAX_BROADCAST_FILES rows (checked above).
        typed = lines.join(F.broadcast(types), "file_name")
    else:
        t = shard_table("file_name")
        known = t.isin(catalog.types) if len(catalog) else F.lit(False)
        typed = (lines.withColumn("edge_type", F.when(known, t))
                 .withColumn("_width", catalog.field_count(F.col("edge_type"))))
    return typed.withColumn("_fields", fields("line"))


def _reason(catalog: EdgeCatalog) -> Column:
    n = F.size("_fields")
    return (F.when(F.col("edge_type").isNull(), F.lit("unknown_type"))
            .when(F.col("line") == catalog.header(F.col("edge_type")), F.lit("header"))
            .when(F.col("line") == "", F.lit("blank"))
            .when(~is_data_line("line"), F.lit("not_data"))
            .when(n != F.col("_width"), F.lit("field_count"))
            .when(field("_fields", 1) == "", F.lit("empty_destination")))


def filter_header_rows(lines: DataFrame) -> DataFrame:
    """Keep data lines: the first character is an ASCII digit (drops headers anywhere in a file)."""
    return lines.where(is_data_line("line"))


def project_edge_fields(lines: DataFrame, catalog: EdgeCatalog) -> DataFrame:
    """Data lines of the catalog's types split into edge_type, src, dst, property and ``well_formed``.

    ``property`` is the third field for types that have one (null otherwise);
    ``well_formed`` says the field count matches the header and the
    destination is non-empty.
    """
    typed = _typed(filter_header_rows(lines), catalog, prune=True).where(F.col("edge_type").isNotNull())
    ok = (F.size("_fields") == F.col("_width")) & (field("_fields", 1) != "")
    return typed.select("edge_type", field("_fields", 0).alias("src"), field("_fields", 1).alias("dst"),
                        F.when(F.col("_width") >= 3, field("_fields", 2)).alias("property"),
                        F.coalesce(ok, F.lit(False)).alias("well_formed"), "file_name", "line_no")


def parse_edges(lines: DataFrame, catalog: EdgeCatalog, keep_origin: bool = True) -> DataFrame:
    """Well-formed edges of the catalog's types, one row per line, repeats kept."""
    typed = _typed(lines, catalog, prune=True).where(F.col("edge_type").isNotNull())
    ok = (is_data_line("line")
          & (F.size("_fields") == F.col("_width"))
          & (field("_fields", 1) != ""))
    prop = F.when(F.col("_width") >= 3, field("_fields", 2))
    cols = [F.col("edge_type"), field("_fields", 0).alias("src"),
            field("_fields", 1).alias("dst"), prop.alias("property")]
    if keep_origin:
        cols += [F.col("file_name"), F.col("line_no")]
    return typed.where(ok).select(*cols)


def classify_lines(lines: DataFrame, catalog: EdgeCatalog) -> DataFrame:
    """Every line with its edge_type (null if unknown) and reason (null if well-formed)."""
    typed = _typed(lines, catalog, prune=False)
    return typed.select("file_name", "line_no", "edge_type", _reason(catalog).alias("reason"),
                        "line")


def rejected_lines(lines: DataFrame, catalog: EdgeCatalog) -> DataFrame:
    """Quarantine: lines an index job skips or rejects, with the reason."""
    return classify_lines(lines, catalog).where(F.col("reason").isNotNull())


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the endpoints of every edge; other columns are kept."""
    swap = {"src": F.col("dst").alias("src"), "dst": F.col("src").alias("dst")}
    return edges.select(*[swap.get(c, F.col(c)) for c in edges.columns])


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Each edge and its mirror (2n rows, self-loops twice), from a single scan."""
    rest = [c for c in edges.columns if c not in ("src", "dst")]
    fwd = F.struct(F.col("src").alias("src"), F.col("dst").alias("dst"), *[F.col(c) for c in rest])
    back = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"), *[F.col(c) for c in rest])
    return edges.select(F.inline(F.array(fwd, back)))


_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_positions(df: DataFrame, order_cols: list[str], group_cols: list[str] = (),
                   name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position within each group, ordered by ``order_cols`` in byte order.

    The rows are range-partitioned on the full sort key (so a vertex with many
    edges spreads over several ranges), sorted within each range and written
    to the checkpoint folder, which fixes the layout. A table with one row per
    (group, range) then gives every range its starting position; it is broadcast
    because its size is bounded by the number of ranges times groups. Rows equal
    in every key get consecutive positions in arbitrary order.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys = group_cols + order_cols
    ranged = (df.repartitionByRange(num_partitions, *keys) if num_partitions
              else df.repartitionByRange(*keys))
    ordered = materialize(ranged.sortWithinPartitions(*keys))
    tagged = (ordered.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
              .withColumn("_row", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)))
    counts = tagged.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy(
        "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = tagged.join(F.broadcast(offsets.drop("_n")), group_cols + ["_part"])
    pos = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    return joined.select(*df.columns, pos.alias(name))


def index_order(edges: DataFrame, group_cols=("edge_type",)) -> DataFrame:
    """Edge index rows with their position: ordered by src, dst, property as text."""
    order = [c for c in ("src", "dst", "property") if c in edges.columns]
    return with_positions(edges, order, list(group_cols))


def cluster_by_vertex(edges: DataFrame, group_cols=("edge_type",), num_partitions: int | None = None) -> DataFrame:
    """Edges laid out in index order: ranges of (group, src, dst, property), each sorted.

    Reading the partitions one after another gives every vertex's edges
    contiguously, in byte order of the source id. The layout is checkpointed,
    so writers can stream it in order.
    """
    keys = list(group_cols) + [c for c in ("src", "dst", "property") if c in edges.columns]
    ranged = (edges.repartitionByRange(num_partitions, *keys) if num_partitions
              else edges.repartitionByRange(*keys))
    return materialize(ranged.sortWithinPartitions(*keys))


def undirected_links(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs (a < b in byte order) of different ids; self-loops dropped."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())


def link_adjacency(links: DataFrame) -> DataFrame:
    """Both directions of every undirected link as (id, nbr)."""
    return links.select(F.inline(F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("nbr")),
        F.struct(F.col("b").alias("id"), F.col("a").alias("nbr")))))
