"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Every text becomes a 64-bit fingerprint; texts whose fingerprints differ in few
bits are near duplicates, and chains of them form a component.

Two fingerprints at most ``radius`` bits apart agree on all but ``radius`` of
any set of bit blocks. Fingerprints are therefore grouped by the bits of each
choice of the other blocks, every such shard gets a BK-tree (children keyed by
their Hamming distance to the parent), and each member searches its own shard's
tree, following only the edges within ``radius`` of its distance to a node. The
search is exact. More, smaller blocks are used as the corpus grows, which keeps
shards small without changing the result.

Defined cases: null and empty texts have no words, get fingerprint zero and link
with each other. Equal texts share a fingerprint, which is searched once. A row
with a null id belongs to its component but never names it. Other columns are
ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphprep.llm.groups import meeting_tasks, roots, whole_groups
from graphprep.operators.graph import connected_components
from graphprep.session import materialize

SHINGLES_AT_ONCE = 1 << 16
SHARD_ROWS = 4096
#: Pairs of a fingerprint and a tree node that a search looks at in one step.
STEP_PAIRS = 1 << 22


def simhash(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of a UTF-8 text: bit i is set if over half the shingle hashes have it."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = words[start:min(n, start + SHINGLES_AT_ONCE) + shingle - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(part) >= shingle else [b" ".join(part)]
        hashes = np.array(list(map(xxh64_intdigest, joined, repeat(seed))), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Sums of up to 255 bits fit a byte, which numpy adds fastest.
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle: int = 3, seed: int = 42) -> Column:
    """The SimHash fingerprint of a text column as a (signed) bigint."""
    @F.arrow_udf(T.LongType())
    def run(texts: pa.Array) -> pa.Array:
        values = [simhash(t, shingle, seed) for t in texts.cast(pa.large_binary()).to_pylist()]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return run(text)


def _tree(root: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of the BK-trees of all shards at once: sorted (parent, distance) keys and children.

    ``root`` gives each member the position of its shard's first member.
    """
    at, pending = root.copy(), np.flatnonzero(root != np.arange(len(root)))
    keys, children = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    while len(pending):
        d = np.bitwise_count(bits[pending] ^ bits[at[pending]]).astype(np.int64)
        edge, first, which = np.unique(at[pending] * 65 + d, return_index=True, return_inverse=True)
        child = pending[first]
        keys.append(edge)
        children.append(child)
        at[pending] = child[which]
        pending = pending[at[pending] != pending]
    key, child = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(key)
    return key[order], child[order]


def _search(root: np.ndarray, bits: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of members of one shard that are at most ``radius`` bits apart."""
    edges, child = _tree(root, bits)
    sizes = np.bincount(root, minlength=len(root))[root]
    parts = np.cumsum(sizes) // STEP_PAIRS
    for part in np.split(np.arange(len(root)), np.flatnonzero(np.diff(parts)) + 1):
        who, node = part, root[part]
        while len(who):
            d = np.bitwise_count(bits[who] ^ bits[node]).astype(np.int64)
            near = (d <= radius) & (who != node)
            yield who[near], node[near]
            lo = np.searchsorted(edges, node * 65 + np.maximum(d - radius, 0))
            hi = np.searchsorted(edges, node * 65 + np.minimum(d + radius, 64), side="right")
            n = hi - lo
            who = np.repeat(who, n)
            node = child[np.arange(len(who)) - np.repeat(np.cumsum(n) - n - lo, n)]


def linked(radius: int):
    """Task function: links of the fingerprints ``bits`` within each ``task``, as stars."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            task = table.column("task").to_numpy()
            signed = table.column("bits").to_numpy()
            starts = np.flatnonzero(np.append(True, task[1:] != task[:-1]))
            root = np.repeat(starts, np.diff(np.append(starts, len(task))))
            label = np.arange(len(task))
            for a, b in _search(root, signed.view(np.uint64), radius):
                label = roots(len(task), np.concatenate([np.arange(len(task)), a]), np.concatenate([label, b]))
            moved = label != np.arange(len(task))
            yield pa.RecordBatch.from_arrays([pa.array(signed[label[moved]]), pa.array(signed[moved])], ["a", "b"])

    return run


def shard_masks(count: int, radius: int) -> list[int]:
    """Bit masks (signed) of which any two fingerprints within ``radius`` agree on at least one.

    64 bits fall into blocks; each mask leaves out ``radius`` of them. The
    number of blocks is the smallest that leaves under 256 random fingerprints
    a shard on average.
    """
    blocks = radius + 1
    while blocks < 2 * radius + 2 and 64 * (blocks - radius) / blocks < math.log2(max(2, count)) - 8:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    block = [(1 << edges[k + 1]) - (1 << edges[k]) for k in range(blocks)]
    masks = [sum(block[k] for k in kept) for kept in combinations(range(blocks), blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3, seed: int = 42) -> DataFrame:
    """(id, bits, component_id) for every row; component_id is the smallest id reachable by links."""
    marked = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle, seed).alias("bits")))
    distinct = materialize(marked.groupBy("bits").agg(F.min("id").alias("first_id")))
    masks = shard_masks(distinct.count(), radius)
    shards = distinct.select("bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks]))
                             .alias("mask", "value")).select("bits", F.struct("mask", "value").alias("shard"))
    links = meeting_tasks(shards, "shard", "bits", SHARD_ROWS).select("task", "bits").mapInArrow(
        linked(radius), "a bigint, b bigint")
    member = connected_components(links).withColumnRenamed("id", "bits")
    named = distinct.join(member, "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = materialize(named.join(names, "component").select("bits", "component_id"))
    return marked.join(lookup, "bits").select("id", "bits", "component_id")
