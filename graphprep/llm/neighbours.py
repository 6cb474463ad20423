"""Nearest neighbours by cosine from randomly rotated one-bit codes.

Every vector is scaled to length one, rotated at random and reduced to the signs
of its components, packed into bits, with one correction scalar: its inner
product with the sign vector (RaBitQ, Gao and Long, SIGMOD 2024). From these a
query's inner product with every vector is estimated together with an error
bound. Only vectors whose upper bound reaches the current k-th best of a query
are compared exactly, in double precision.

Queries are a stated set. They run in blocks of bounded size, one after another. A
block is broadcast to all tasks, which scan the index once for it, and is released
when its results are saved.

Defined cases: vectors that are null, zero or hold null or non-finite components
take no part, nor do those of another than the most frequent length. A query
never finds its own row; equal vectors tie and the smaller id comes first. With
fewer than k candidates all are returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphprep.llm.vectors import common_length, matrix, unit, usable
from graphprep.session import materialize

QUERY_BITS = 6
CODES_AT_ONCE = 2048


def rotation(dim: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def _pack(signs: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    packed = np.packbits(signs, axis=1)
    padded = np.zeros((len(signs), -(-packed.shape[1] // 8) * 8), dtype=np.uint8)
    padded[:, :packed.shape[1]] = packed
    return padded.view(np.uint64)


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 1) -> DataFrame:
    """(id, vector, code, scale) for every usable row: packed signs and the correction scalar."""
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable(F.col("vector")))
    dim = common_length(kept, "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(dim, seed)
        for batch in batches:
            if not batch.num_rows:
                continue
            turned = unit(matrix(batch.column(1))) @ turn
            codes = pa.array([c.tobytes() for c in _pack(turned > 0)], pa.binary())
            scale = np.abs(turned).sum(axis=1) / math.sqrt(dim)
            yield pa.RecordBatch.from_arrays([*batch.columns, codes, pa.array(scale)], ["id", "vector", "code", "scale"])

    kinds = {f.name: f.dataType.simpleString() for f in kept.schema}
    return materialize(kept.where(F.size("vector") == dim).mapInArrow(
        run, f"id {kinds['id']}, vector {kinds['vector']}, code binary, scale double"))


class _Queries:
    """A block of queries: unit vectors, and their rotated components as planes of bits."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int):
        self.ids, self.unit = ids, unit(vectors)
        turned = self.unit @ rotation(vectors.shape[1], seed)
        self.dim = vectors.shape[1]
        self.low = turned.min(axis=1)
        self.step = np.maximum(turned.max(axis=1) - self.low, 1e-12) / (2**QUERY_BITS - 1)
        level = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [_pack((level >> b) & 1 == 1) for b in range(QUERY_BITS)]
        self.total = level.sum(axis=1)

    def estimate(self, code: np.ndarray, scale: np.ndarray, spread: float) -> tuple[np.ndarray, np.ndarray]:
        """Estimated cosines of all queries and codes, and how far off they may be."""
        ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
        dot = np.zeros((len(self.ids), len(code)), dtype=np.float32)
        for b, plane in enumerate(self.planes):
            for word in range(code.shape[1]):
                dot += np.bitwise_count(plane[:, word, None] & code[None, :, word]) * np.float32(1 << b)
        signed = (2 * self.step[:, None] * dot + 2 * self.low[:, None] * ones
                  - (self.step * self.total + self.dim * self.low)[:, None]) / math.sqrt(self.dim)
        off = spread * np.sqrt(np.maximum(1 - scale**2, 0) / max(1, self.dim - 1)) + self.step.max()
        return signed / scale, off / scale


def search(index: DataFrame, is_query: Column, k: int = 5, spread: float = 4.0, seed: int = 1,
           block: int = 8192) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest other rows of every row that ``is_query`` marks.

    ``spread`` is the error bound in standard deviations of the estimate.
    ``seed`` is that of the index. ``block`` bounds the queries of one scan.
    """
    queries = index.where(is_query).select("id", "vector")
    blocks = max(1, -(-queries.count() // (block // 2)))
    kind = dict(index.dtypes)["id"]
    context = index.sparkSession.sparkContext
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = []
    for b in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).collect()
        if not rows:
            continue
        sent = context.broadcast(_Queries(np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=np.float64), seed))
        best = index.select("id", "vector", "code", "scale").mapInArrow(
            _scan(sent, k, spread), f"query_id {kind}, id {kind}, score double")
        found.append(materialize(best.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
                                 .select("query_id", "rank", "id", "score")))
        sent.destroy()
    if not found:
        return index.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    return reduce(DataFrame.unionAll, found)


def _scan(sent, k: int, spread: float):
    """Task function: each query's best ``k`` rows of a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = sent.value
        n = len(q.ids)
        best = np.full((n, k), -np.inf)
        best_id = np.zeros((n, k), dtype=q.ids.dtype)
        for batch in batches:
            for start in range(0, batch.num_rows, CODES_AT_ONCE):
                part = batch.slice(start, CODES_AT_ONCE)
                ids = part.column(0).to_numpy(zero_copy_only=False)
                units = unit(matrix(part.column(1)))
                code = np.frombuffer(b"".join(part.column(2).to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
                guess, off = q.estimate(code, part.column(3).to_numpy(), spread)
                other = q.ids[:, None] != ids[None, :]
                floor = best[:, -1]
                if len(ids) > k:
                    # k rows are at least this near, so nothing below can be among the best k.
                    sure = np.where(other, guess - off, -np.inf)
                    floor = np.maximum(floor, np.partition(sure, -k, axis=1)[:, -k])
                who, row = np.nonzero(other & (guess + off >= floor[:, None]))
                exact = np.empty(len(who))
                for s in range(0, len(who), 1 << 18):
                    exact[s:s + (1 << 18)] = np.einsum("ij,ij->i", q.unit[who[s:s + (1 << 18)]], units[row[s:s + (1 << 18)]])
                who = np.concatenate([np.repeat(np.arange(n), k), who])
                score = np.concatenate([best.ravel(), exact])
                member = np.concatenate([best_id.ravel(), ids[row]])
                order = np.lexsort((member, -score, who))
                who = who[order]
                place = np.arange(len(who)) - np.searchsorted(who, who)
                order = order[place < k]
                best, best_id = score[order].reshape(n, k), member[order].reshape(n, k)
        keep = np.isfinite(best).ravel()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(q.ids, k)[keep]), pa.array(best_id.ravel()[keep]), pa.array(best.ravel()[keep])],
            ["query_id", "id", "score"])

    return run
