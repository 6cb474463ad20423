"""Sources: Parquet dataset tables and raw pipe-delimited shard files."""

from graphprep.sources.tables import (
    catalog,
    edge_lines,
    person_emails,
    person_languages,
    persons,
    places,
    read_table,
    table_path,
    tags,
)

__all__ = [
    "catalog",
    "edge_lines",
    "person_emails",
    "person_languages",
    "persons",
    "places",
    "read_table",
    "table_path",
    "tags",
]
