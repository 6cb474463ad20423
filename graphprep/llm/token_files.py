"""Count the tokens of every document in flat token files without an index.

A token file is nothing but token ids, two or four bytes each, little-endian,
with a separator id after every document. Files are cut into blocks; each block
is searched for separators with one vector comparison. A document may begin
blocks before it ends, so a prefix scan over the blocks of a file (running count
of separators, running position of the last one) gives every block the start
and number of its first document.

Spark lists the files, and every task reads only the byte ranges of its blocks
through Arrow, so a file may be of any size. Where Arrow cannot open the file
system, Spark hands out whole files, and each must stay below 2 GB.

Defined cases: two separators in a row enclose a document of 0 tokens. Tokens
after the last separator form a document that is not ``closed``. An empty file
holds no document. A file that ends within a token raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphprep.session import materialize

BLOCK_BYTES = 1 << 20
TASK_BLOCKS = 64


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path as Spark lists it, and the path within."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, name = rest.removeprefix("//").partition("/")
    system, root = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{authority}/")
    return system, f"{root.rstrip('/')}/{name}"


def _opens(path: str) -> bool:
    try:
        system, name = _located(path)
        return system.get_file_info(name).is_file
    except (OSError, pa.ArrowException):
        return False


def _read_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each (path, block), one block at a time."""
    for batch in batches:
        for path, block in zip(*(c.to_pylist() for c in batch.columns)):
            system, name = _located(path)
            with system.open_input_file(name) as file:
                file.seek(block * block_bytes)
                data = file.read(block_bytes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([block], pa.int64()), pa.array([data], pa.binary())], ["path", "block", "data"])


def _separators(separator: int, width: int, block_bytes: int):
    """Task function: positions of all separators, and one row (``at`` null) for each block."""
    kind = np.dtype(f"<u{width}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, blocks, data = batch.columns
            for row in range(batch.num_rows):
                block = blocks[row].as_py()
                tokens = np.frombuffer(data[row].as_buffer(), dtype=kind)
                at = np.flatnonzero(tokens == separator) + block * (block_bytes // width)
                n = len(at) + 1
                yield pa.RecordBatch.from_arrays(
                    [files.take(pa.array([row] * n)), pa.array([block] * n, pa.int64()), pa.array([*at.tolist(), None], pa.int64()),
                     pa.array(np.append(np.arange(n - 1), n - 1)), pa.array([len(tokens)] * n, pa.int64()),
                     pa.array([int(at[-1]) if n > 1 else None] * n, pa.int64())],
                    ["file", "block", "at", "place", "tokens", "last"])

    return run


def document_lengths(spark: SparkSession, path: str, separator: int, width: int = 2,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, document, start, n_tokens, closed): each document's number and first token within its file."""
    source = spark.read.format("binaryFile").load(path).where("length > 0")
    length = F.when(F.col("length") % width == 0, F.col("length")).otherwise(
        F.raise_error(F.concat(F.lit("file ends within a token: "), F.col("path"))))
    block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("length") / block_bytes) - 1)).alias("block")
    files = materialize(source.select("path", length.alias("length")))
    total = files.agg(F.min("path").alias("path"), F.sum(F.ceil(F.col("length") / block_bytes)).alias("blocks")).first()
    separators = _separators(separator, width, block_bytes)
    if total["path"] is None or _opens(total["path"]):
        blocks = total["blocks"] or 1
        tasks = min(blocks, max(spark.sparkContext.defaultParallelism, -(-blocks // TASK_BLOCKS)))
        placed = files.select("path", block).repartition(tasks)
        search = lambda batches: separators(_read_blocks(batches, block_bytes))
    else:
        placed = source.select("path", block, "content").select(
            "path", "block", F.substr("content", (F.col("block") * block_bytes + 1).cast("int"), F.lit(block_bytes)).alias("data"))
        search = separators
    found = materialize(placed.mapInArrow(
        search, "file string, block bigint, at bigint, place bigint, tokens bigint, last bigint"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.where("at IS NULL").select(
        "file", "block", F.coalesce(F.sum("place").over(earlier), F.lit(0)).alias("first"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("open"),
        F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull().alias("ends"),
        (F.col("block") * (block_bytes // width) + F.col("tokens")).alias("end"),
        F.col("place").alias("n"), F.col("last").alias("own"))
    # A document starts after the separator before it, which may lie blocks away.
    before = F.lag("at").over(Window.partitionBy("file", "block").orderBy("at"))
    closed = (found.where("at IS NOT NULL").withColumn("before", before)
              .join(scanned.select("file", "block", "first", "open"), ["file", "block"])
              .select("file", (F.col("first") + F.col("place")).alias("document"),
                      (F.coalesce("before", "open") + 1).alias("start"), F.col("at").alias("stop"), F.lit(True).alias("closed")))
    left = scanned.where("ends").select(
        "file", (F.col("first") + F.col("n")).alias("document"), (F.coalesce("own", "open") + 1).alias("start"),
        F.col("end").alias("stop"), F.lit(False).alias("closed")).where("start < stop")
    return closed.unionByName(left).select("file", "document", "start", (F.col("stop") - F.col("start")).alias("n_tokens"), "closed")
