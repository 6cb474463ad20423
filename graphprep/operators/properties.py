"""Multi-valued property operators: collect values per id, attach them to vertices.

A property frame has one row per value: ``id, value, file_name, line_no``.
Values keep file order (file name as text, then line number), repeats are
kept, and ids are compared as exact text ('007' is not '7').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphprep.functions.text import value_list


def collect_property_values(props: DataFrame, name: str = "values") -> DataFrame:
    """(id, <name>) with the non-null values of each id in file order.

    ``collect_list`` combines map-side, so each task ships one partial list per
    id; the final sort on (file_name, line_no) restores file order.
    """
    ordered = F.array_sort(F.collect_list(F.struct("file_name", "line_no", "value")))
    return (props.where(F.col("value").isNotNull())
            .groupBy("id")
            .agg(F.transform(ordered, lambda s: s["value"]).alias(name)))


def attach_property(vertices: DataFrame, collected: DataFrame, name: str,
                    id_col: str = "id", as_text: bool = False) -> DataFrame:
    """Left-join collected values onto every vertex row; a miss gives [] (or '')."""
    values = collected.withColumnRenamed("id", "_pid")
    joined = vertices.join(values, vertices[id_col] == values["_pid"], "left").drop("_pid")
    filled: Column = F.coalesce(F.col(name), F.array().cast("array<string>"))
    if as_text:
        filled = value_list(F.col(name))
    return joined.withColumn(name, filled)
