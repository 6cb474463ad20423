"""Edge catalog: the edge types of the graph, their endpoint labels and headers.

A dataset normally carries its catalog as a table (``edge_catalog``); the
default below is the social-network layout the preparation tools were written
for. The catalog is metadata with one row per edge type, so it is read to the
driver and turned into literal expressions and scan filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Largest catalog accepted; a catalog is a list of edge types, not data.
MAX_EDGE_TYPES = 10_000


@dataclass(frozen=True)
class EdgeSpec:
    edge_type: str
    source_label: str
    destination_label: str
    property_name: str | None
    header: str
    undirected: bool = False

    @property
    def header_fields(self) -> list[str]:
        return self.header.split("|")

    @property
    def field_count(self) -> int:
        return len(self.header_fields)

    @property
    def has_property(self) -> bool:
        return self.field_count >= 3

    @property
    def reversed_header(self) -> str:
        names = self.header_fields
        names[0], names[1] = names[1], names[0]
        return "|".join(names)


def _spec(edge_type: str, prop: str | None = None, undirected: bool = False) -> EdgeSpec:
    src, _, dst = edge_type.split("_")
    src_label = {"tagclass": "TagClass"}.get(src, src.capitalize())
    dst_label = {"tagclass": "TagClass"}.get(dst, dst.capitalize())
    header = f"{src_label}.id|{dst_label}.id" + (f"|{prop}" if prop else "")
    return EdgeSpec(edge_type, src_label, dst_label, prop, header, undirected)


# The 23 edge types of the social-network data set, with their property names:
# 22 directed types in name order, then the undirected knows relation.
DEFAULT_CATALOG: tuple[EdgeSpec, ...] = (
    _spec("comment_hasCreator_person"),
    _spec("comment_hasTag_tag"),
    _spec("comment_isLocatedIn_place"),
    _spec("comment_replyOf_comment"),
    _spec("comment_replyOf_post"),
    _spec("forum_containerOf_post"),
    _spec("forum_hasMember_person", "joinDate"),
    _spec("forum_hasModerator_person"),
    _spec("forum_hasTag_tag"),
    _spec("organisation_isLocatedIn_place"),
    _spec("person_hasInterest_tag"),
    _spec("person_isLocatedIn_place"),
    _spec("person_likes_comment", "creationDate"),
    _spec("person_likes_post", "creationDate"),
    _spec("person_studyAt_organisation", "classYear"),
    _spec("person_workAt_organisation", "workFrom"),
    _spec("place_isPartOf_place"),
    _spec("post_hasCreator_person"),
    _spec("post_hasTag_tag"),
    _spec("post_isLocatedIn_place"),
    _spec("tagclass_isSubclassOf_tagclass"),
    _spec("tag_hasType_tagclass"),
    _spec("person_knows_person", "creationDate", undirected=True),
)

# Edge types of the forward index tool (the like relations).
FORWARD_TYPES = ("person_likes_comment", "person_likes_post")
# The undirected relation expanded by the dual job.
KNOWS = "person_knows_person"


class EdgeCatalog:
    """An ordered collection of edge specs with helpers for expressions."""

    def __init__(self, specs):
        self.specs = tuple(sorted(specs, key=lambda s: s.edge_type))
        self._by_type = {s.edge_type: s for s in self.specs}

    def __iter__(self):
        return iter(self.specs)

    def __len__(self):
        return len(self.specs)

    def __contains__(self, edge_type):
        return edge_type in self._by_type

    def __getitem__(self, edge_type: str) -> EdgeSpec:
        return self._by_type[edge_type]

    @property
    def types(self) -> list[str]:
        return [s.edge_type for s in self.specs]

    def directed_types(self) -> list[str]:
        return [s.edge_type for s in self.specs if not s.undirected]

    def undirected_types(self) -> list[str]:
        return [s.edge_type for s in self.specs if s.undirected]

    def subset(self, types) -> "EdgeCatalog":
        missing = [t for t in types if t not in self._by_type]
        if missing:
            raise KeyError(f"edge types not in catalog: {missing}")
        return EdgeCatalog(self._by_type[t] for t in types)

    def _lookup(self, key: Column, values: dict) -> Column:
        """Map an edge-type column to a per-type literal (null for unknown types)."""
        if not values:
            return F.lit(None)
        pairs = []
        for k, v in values.items():
            pairs += [F.lit(k), F.lit(v)]
        return F.create_map(*pairs)[key]

    def field_count(self, edge_type: Column) -> Column:
        return self._lookup(edge_type, {s.edge_type: s.field_count for s in self.specs})

    def header(self, edge_type: Column) -> Column:
        return self._lookup(edge_type, {s.edge_type: s.header for s in self.specs})

    def source_label(self, edge_type: Column) -> Column:
        return self._lookup(edge_type, {s.edge_type: s.source_label for s in self.specs})

    def destination_label(self, edge_type: Column) -> Column:
        return self._lookup(edge_type, {s.edge_type: s.destination_label for s in self.specs})

    def file_filter(self, file_name: Column) -> Column:
        """Prefix filter on shard names; Parquet pushes it down as StartsWith."""
        cond = F.lit(False)
        for t in self.types:
            cond = cond | file_name.startswith(f"{t}_")
        return cond


def load_catalog(spark: SparkSession, path: str) -> EdgeCatalog:
    """Read an edge catalog table (Parquet) into an :class:`EdgeCatalog`."""
    df = spark.read.parquet(path).select(
        "edge_type", "source_label", "destination_label", "property_name", "header", "undirected")
    rows = df.limit(MAX_EDGE_TYPES + 1).collect()
    if len(rows) > MAX_EDGE_TYPES:
        raise ValueError(f"edge catalog has more than {MAX_EDGE_TYPES} types")
    return EdgeCatalog(
        EdgeSpec(r.edge_type, r.source_label, r.destination_label, r.property_name, r.header,
                 bool(r.undirected))
        for r in rows)


def default_catalog() -> EdgeCatalog:
    return EdgeCatalog(DEFAULT_CATALOG)
