"""Drop lines that many documents share (boilerplate, menus, licence footers).

Texts split at ``\\n``. A line's key is the line without ASCII white space at
its ends and with A-Z lower-cased; keys are compared by their 128-bit digest. A
key found in at least ``min_docs`` documents loses all its lines everywhere. The
remaining lines keep their order and are joined by ``\\n`` again.

Only digests are exploded and counted, so a line that stands in a third of all
documents costs one partial count a task; texts move once, by their own id.

Defined cases: a null or empty text is one empty line and returns as an empty
text. Keys shorter than ``min_chars`` are never dropped. Every row counts as a
document of its own, also when ids or whole rows repeat. A row whose id is null
is handled like any other.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphprep.session import materialize

ASCII_SPACE = " \t\n\x0b\f\r"


def line_digests(text: Column, min_chars: int) -> Column:
    """Digest of every line's key: trimmed of ASCII white space, A-Z lower-cased; null if shorter than ``min_chars``."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

    def digest(line: Column) -> Column:
        key = F.btrim(line, F.lit(ASCII_SPACE))
        return F.when(F.char_length(key) >= min_chars, F.md5(key))

    return F.transform(F.split(lower, "\n", -1), digest)


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10,
                      min_chars: int = 1) -> DataFrame:
    """The documents with their remaining text, plus ``n_lines`` (before) and ``n_dropped``.

    All other columns stay; columns already named like the two counts are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows are told apart by id and text; equal rows lose equal lines.
    row = [F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text")]
    lines = materialize(docs.select(*row, line_digests(text, min_chars).alias("digests")))
    common = materialize(
        lines.select(F.explode(F.array_distinct("digests")).alias("digest")).where("digest IS NOT NULL")
        .groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_docs).select("digest"))
    dropped = (lines.select("_id", "_text", F.posexplode("digests").alias("at", "digest"))
               .join(common, "digest").groupBy("_id", "_text").agg(F.collect_set("at").alias("_dropped")))
    # The split text travels in place of the text, and all other columns in one, so their names can't clash.
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    rest = docs.select(F.struct(*others).alias("_doc"), *row, F.split(text, "\n", -1).alias("_parts"))
    joined = rest.join(dropped.withColumnsRenamed({"_id": "_id2", "_text": "_text2"}),
                       F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_text") == F.col("_text2")), "left")
    places = F.sequence(F.lit(0), F.size("_parts") - 1)
    kept = F.when(F.col("_dropped").isNull(), F.col("_parts")).otherwise(
        F.transform(F.array_except(places, F.col("_dropped")), lambda i: F.get(F.col("_parts"), i)))
    columns = [F.array_join(kept, "\n").alias(c) if c == text_col else F.col("_doc").getField(c).alias(c) for c in docs.columns
               if c not in ("n_lines", "n_dropped")]
    return joined.select(*columns, F.size("_parts").cast("long").alias("n_lines"),
                         F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))
