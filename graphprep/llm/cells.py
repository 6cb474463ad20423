"""Near-duplicate embeddings: k-means cells, blocked cosine products, one vector kept a group.

Spherical k-means on a bounded sample gives cell centres. Every distinct vector
is at home in the cell of its nearest centre and compared with the vectors at
home there. It also visits each later cell whose border is close enough for a
partner to lie behind it. Large cells are cut into blocks that meet in tasks of
their own, so no cell has to fit in one task. Blocks are large, because every
further block of a cell means one more copy of its vectors, and a task multiplies
them a few rows at a time.

A pair at the threshold lies ``sqrt(2 - 2 * threshold)`` apart, so no partner lies
farther behind a border, and no pair is missed. A number as ``spread`` saves visits
where vectors vary in all directions alike: it allows only for so many standard
deviations of the part of this distance that points across the border. Vectors
that vary in few directions lose links by it.

Defined cases: vectors that are null, zero or hold null or non-finite components
link with nothing and are kept, as are those of another than the most frequent
length. Equal vectors are compared once and link with each other. Columns beside
id and vector are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphprep.llm.groups import meeting_tasks, roots, whole_groups
from graphprep.llm.vectors import common_length, matrix, sample, unit, usable
from graphprep.operators.graph import connected_components
from graphprep.session import materialize

SAMPLE_ROWS = 16_384
CELL_ROWS = 8192
BLOCK_ROWS = 16_384
STRIP_ROWS = 256


def spherical_kmeans(points: np.ndarray, k: int, rounds: int = 15, seed: int = 1) -> np.ndarray:
    """Unit centres of ``k`` cells of unit vectors."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), size=min(k, len(points)), replace=False)]
    for _ in range(rounds):
        cell = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, points)
        length = np.linalg.norm(sums, axis=1)
        centres = np.where(length[:, None] > 1e-9, sums / np.maximum(length, 1e-9)[:, None], centres)
    return np.unique(centres, axis=0)


def _assign(centres: np.ndarray, reach: float):
    """Task function: each vector's home cell, and as a guest the later cells it may have partners in."""
    gap = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    np.fill_diagonal(gap, np.inf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                near = unit(matrix(part.column(1))) @ centres.T
                home = near.argmax(axis=1)
                border = (near.max(axis=1)[:, None] - near) / gap[home]
                visit = (border <= reach) & (np.arange(len(centres)) > home[:, None])
                visit[np.arange(len(home)), home] = True
                row, cell = np.nonzero(visit)
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(row)) for c in part.columns), pa.array(cell.astype(np.int32)), pa.array(cell != home[row])],
                    ["id", "vector", "copies", "cell", "guest"])

    return run


def _links(x: np.ndarray, y: np.ndarray, x_copies: np.ndarray, y_copies: np.ndarray, same: bool,
           threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked rows and the smallest connected row for each of ``x`` and ``y`` (of ``x`` alone if both are the ``same``).

    Links are joined strip by strip, so a dense group never lists all its pairs at once.
    """
    shift = 0 if same else len(x)
    nodes = np.arange(shift + len(y))
    count, label = np.zeros(len(nodes), dtype=np.int64), nodes
    for start in range(0, len(x), STRIP_ROWS):
        near = x[start:start + STRIP_ROWS] @ y.T >= threshold
        if same:
            near[np.arange(len(near)), np.arange(start, start + len(near))] = False
        a, b = np.nonzero(near)
        if not len(a):
            continue
        a += start
        count[:len(x)] += np.bincount(a, y_copies[b], len(x)).astype(np.int64)
        if not same:
            count[shift:] += np.bincount(b, x_copies[a], len(y)).astype(np.int64)
        label = roots(len(nodes), np.append(a, nodes), np.append(b + shift, label))
    return count, label


def _compare(threshold: float):
    """Task function: per vector the linked rows met in a task, and a star of links for each group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            task = table.column("task").to_numpy()
            starts = np.append(np.flatnonzero(np.append(True, task[1:] != task[:-1])), len(task))
            for lo, hi in zip(starts[:-1], starts[1:]):
                group = table.slice(lo, hi - lo)
                ids, block = group.column("id").to_numpy(), group.column("_block").to_numpy()
                copies, x = group.column("copies").to_numpy(), unit(matrix(group.column("vector")))
                # Sorted by block: a task holds one block to compare within, or two to compare across.
                cut = int(np.searchsorted(block, block[0], side="right"))
                single = cut == len(ids)
                if single and not group.column("within")[0].as_py():
                    continue
                left, right = (slice(0, cut), slice(0, cut)) if single else (slice(0, cut), slice(cut, len(ids)))
                count, label = _links(x[left], x[right], copies[left], copies[right], single, threshold)
                met = count > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[met]), pa.array(ids[label[met]]), pa.array(count[met])], ["id", "root", "links"])

    return run


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9,
                    spread: float | None = None, cell_rows: int = CELL_ROWS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(id, n_links, component_id, kept) for every row; the smallest id of a component is kept.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``.
    Centres are fitted on at most ``sample_rows`` vectors.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    good = rows.where(usable(F.col("vector")))
    dim = common_length(good, "vector")
    distinct = materialize(good.where(F.size("vector") == dim).groupBy("vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).select("id", "vector", "copies"))
    n = distinct.count()
    if not n:
        return rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"),
                           F.lit(True).alias("kept"))
    centres = spherical_kmeans(sample(distinct, "id", "vector", sample_rows), max(1, min(sample_rows // 16, n // cell_rows)))
    apart = math.sqrt(2 - 2 * threshold)
    reach = apart if spread is None else min(apart, spread * apart / math.sqrt(dim))
    kinds = dict(distinct.dtypes)
    placed = distinct.mapInArrow(_assign(centres, reach), f"id {kinds['id']}, vector {kinds['vector']}, copies bigint, cell int, guest boolean")
    tasks = meeting_tasks(placed, "cell", "id", BLOCK_ROWS, "guest")
    met = materialize(tasks.select("task", "_block", "within", "id", "vector", "copies").mapInArrow(
        _compare(threshold), f"id {kinds['id']}, root {kinds['id']}, links bigint"))
    links = met.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")).distinct()
    member = connected_components(links)
    counted = met.groupBy("id").agg(F.sum("links").alias("links"))
    found = materialize(
        distinct.join(counted, "id", "left").join(member, "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")))
    return rows.join(found, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
