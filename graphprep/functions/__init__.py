"""Column expressions shared by the jobs. All are built-in Spark functions."""

from graphprep.functions.text import (
    FIELD_SEPARATOR,
    LIST_SEPARATOR,
    field,
    fields,
    is_data_line,
    join_fields,
    month_prefix,
    day_prefix,
    normal_numeric_id,
    shard_batch,
    shard_series,
    serialize_value_list,
    shard_table,
    value_list,
)

__all__ = [
    "FIELD_SEPARATOR",
    "LIST_SEPARATOR",
    "field",
    "fields",
    "is_data_line",
    "join_fields",
    "month_prefix",
    "day_prefix",
    "normal_numeric_id",
    "shard_batch",
    "shard_series",
    "serialize_value_list",
    "shard_table",
    "value_list",
]
