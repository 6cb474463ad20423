"""Text column expressions for pipe-delimited shard lines.

Every value in the graph files is text and is compared as text: ids keep
leading zeros and sort in byte order ("10" before "2"). None of these
expressions casts a value, so nothing is lost and ANSI mode never fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of every shard line, and the separator of serialized lists.
FIELD_SEPARATOR = "|"
LIST_SEPARATOR = ";"

# A shard file is named <table>_<N>_<M>.csv; <table> may contain underscores.
_SHARD_NAME = r"^(.+)_([0-9]+)_([0-9]+)\.csv$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(line: Column | str) -> Column:
    """Split a line at every separator, keeping empty and trailing fields."""
    return F.split(_col(line), r"\|", -1)


def field(parts: Column | str, index: int) -> Column:
    """0-based field of a split line, null when the line is shorter."""
    return F.get(_col(parts), index)


def is_data_line(line: Column | str) -> Column:
    """True when the first character is an ASCII digit (headers and junk are not)."""
    return F.coalesce(F.ascii(_col(line)).between(48, 57), F.lit(False))


def join_fields(*cols: Column | str) -> Column:
    """Pipe-join values into one line; null values are skipped, '' is kept."""
    return F.concat_ws(FIELD_SEPARATOR, *[_col(c) for c in cols])


def shard_table(file_name: Column | str) -> Column:
    """Table (edge type) of a shard file name, null when the name has no shard suffix."""
    t = F.regexp_extract(_col(file_name), _SHARD_NAME, 1)
    return F.when(t != "", t)


def shard_series(file_name: Column | str) -> Column:
    """The <N> part of <table>_<N>_<M>.csv as text, null when absent."""
    n = F.regexp_extract(_col(file_name), _SHARD_NAME, 2)
    return F.when(n != "", n)


def shard_batch(file_name: Column | str) -> Column:
    """The <M> part of <table>_<N>_<M>.csv as a whole number (decimal, so long runs of digits fit)."""
    m = F.regexp_extract(_col(file_name), _SHARD_NAME, 3)
    return F.when(m != "", m.try_cast("decimal(38,0)"))


def month_prefix(date_text: Column | str) -> Column:
    """'YYYY-MM' when the text starts with four digits, '-', two digits; else null."""
    c = _col(date_text)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}"), F.substring(c, 1, 7))


def day_prefix(date_text: Column | str) -> Column:
    """'YYYY-MM-DD' when the text starts with a full date; else null."""
    c = _col(date_text)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(c, 1, 10))


def normal_numeric_id(id_text: Column | str) -> Column:
    """Digits-only id with leading zeros removed ('0' if nothing is left); null otherwise."""
    c = _col(id_text)
    stripped = F.regexp_replace(c, r"^0+", "")
    return F.when(c.rlike(r"^[0-9]+$"), F.when(stripped == "", F.lit("0")).otherwise(stripped))


def value_list(values: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """Serialize a list of strings joined by ``sep``, without escaping; '' for null or empty."""
    return F.coalesce(F.array_join(_col(values), sep), F.lit(""))


def serialize_value_list(values: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """Join a list of strings with ``sep``, without escaping ('' for null or empty)."""
    return value_list(values, sep)
