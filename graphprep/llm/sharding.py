"""Spread documents over shards of nearly equal bytes by a histogram sort.

Rows are ordered by a hash of their text and then of their id. Splitters between
shards are found as in histogram sort (Solomonik and Kale, IPDPS 2010): every
round counts the exact bytes below a set of probe keys over all partitions and
narrows each splitter's interval, until the bytes below it are within tolerance
of its target. Only then do the rows move, once.

Equal texts share a shard, unless they are larger than a whole one. They are neighbours
in this order, and a splitter that falls between copies moves to the nearer end of
their group. So that this hardly changes a shard's size, groups of more than a
hundredth of a shard are placed before, each in the shard that is emptiest so far;
there are at most a hundred of them for each shard. The splitters share out the rest.

Defined cases: a null text counts as empty. Rows equal in text and id have equal
keys and stay together. Equal rows take different slots. An empty table gives
an empty result. Earlier ``size``, ``shard`` and ``slot`` columns are replaced;
all other columns stay, whatever their names.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphprep.session import local_frame, materialize

PROBES = 32
TOLERANCE = 0.001
GROUP_BYTES = 8 << 20
#: Groups of copies with more than one part in so many of a shard are placed on their own.
LARGE_GROUP = 100
_HALF = 1 << 63


def _split_key(key: int) -> tuple[int, int]:
    """The two signed bigints of a 128-bit key."""
    return (key >> 64) - _HALF, (key & (2 * _HALF - 1)) - _HALF


def _key_bytes(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Keys whose byte order is the order of (high, low)."""
    sign = np.uint64(_HALF)
    return np.stack([high.view(np.uint64) ^ sign, low.view(np.uint64) ^ sign], axis=1).astype(">u8").view("S16").ravel()


def count_below(keys: DataFrame, probes: list[int]) -> list[tuple[int, int, int, int]]:
    """For each gap between sorted probes: (gap, bytes, smallest key, largest key) of its rows."""
    edges = np.array([p.to_bytes(16, "big") for p in probes], dtype="S16")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low, size = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            order = np.lexsort((low, high))
            high, low, size = high[order], low[order], size[order]
            gap = np.searchsorted(edges, _key_bytes(high, low), side="right")
            found, first = np.unique(gap, return_index=True)
            last = np.append(first[1:], len(gap)) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (found, np.add.reduceat(size, first), high[first], low[first], high[last], low[last])],
                ["gap", "size", "h0", "l0", "h1", "l1"])

    counted = keys.select("high", "low", "size").mapInArrow(
        run, "gap bigint, size bigint, h0 bigint, l0 bigint, h1 bigint, l1 bigint")
    rows = counted.groupBy("gap").agg(F.sum("size"), F.min(F.struct("h0", "l0")), F.max(F.struct("h1", "l1"))).collect()
    whole = lambda pair: ((pair[0] + _HALF) << 64) + pair[1] + _HALF
    return sorted((r[0], r[1], whole(r[2]), whole(r[3])) for r in rows)


def find_splitters(keys: DataFrame, shares: list[float], tolerance: float = TOLERANCE, probes: int = PROBES) -> list[int]:
    """Keys that cut the rows of ``keys`` (high, low, size) into runs whose sizes are as ``shares``."""
    everything = count_below(keys, [])
    if not everything:
        return [0] * (len(shares) - 1)
    _, total, first, last = everything[0]
    slack = tolerance * total / len(shares)
    targets = (np.cumsum(shares)[:-1] * total / sum(shares)).tolist()
    # Bytes below the low end of an interval stay under its target, those below the high end do not.
    ends = [((first, 0), (last + 1, total)) for _ in targets]
    while True:
        best = [min(e, key=lambda x: abs(x[1] - t)) for e, t in zip(ends, targets)]
        open_ends = [e for e, b, t in zip(ends, best, targets) if abs(b[1] - t) > slack and e[1][0] - e[0][0] > 1]
        if not open_ends:
            return [b[0] for b in best]
        at = sorted({lo + (hi - lo) * k // (probes + 1) for (lo, _), (hi, _) in open_ends for k in range(1, probes + 1)}
                    | {end[0] for pair in open_ends for end in pair})
        # Known places: each probe, and the first and last key found in each gap.
        below, known = 0, {}
        gaps = {g: (size, lo, hi) for g, size, lo, hi in count_below(keys, at)}
        for g in range(len(at) + 1):
            if g in gaps:
                size, lo, hi = gaps[g]
                known[lo], known[hi + 1] = below, below + size
                below += size
            if g < len(at):
                known[at[g]] = below
        places = sorted(known.items())
        for k, t in enumerate(targets):
            lo, hi = ends[k]
            if (lo, hi) in open_ends:
                ends[k] = (max([lo, *(p for p in places if p[1] < t)]), min([hi, *(p for p in places if p[1] >= t)]))


def place_large_groups(groups: list[tuple[int, int]], shards: int, total: int) -> tuple[list[tuple[int, int]], list[float]]:
    """(key, shard) of each group (key, bytes), and what every shard can still take so that all come to the same size."""
    loads = [(0, k) for k in range(shards)]
    placed = []
    for key, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((key, shard))
    filled = np.array([load for load, _ in sorted(loads, key=lambda x: x[1])], dtype=float)
    rest = total - filled.sum()
    # The level up to which the rest fills the emptier shards.
    order = np.sort(filled)
    level = next(level for n in range(shards, 0, -1) if (level := (rest + order[:n].sum()) / n) >= order[n - 1])
    return placed, np.maximum(level - filled, 0).tolist()


def move_out_of_groups(keys: DataFrame, splitters: list[int], divisible: set[int]) -> list[int]:
    """Splitters that lie between equal texts, moved to the nearer end of their group, unless it is ``divisible``."""
    last = 2 * _HALF * 2 * _HALF - 1
    ends = {s: (s >> 64 << 64, min((s >> 64) + 1 << 64, last)) for s in splitters}
    at = sorted({*splitters, *(p for pair in ends.values() for p in pair)})
    sizes = {gap: size for gap, size, _, _ in count_below(keys, at)}
    below = dict(zip(at, np.cumsum([sizes.get(k, 0) for k in range(len(at))]).tolist()))

    def moved(splitter: int) -> int:
        start, end = ends[splitter]
        if _split_key(splitter)[0] in divisible:
            return splitter
        return start if below[splitter] - below[start] <= below[end] - below[splitter] else end

    return [moved(s) for s in splitters]


def shard_by_bytes(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` (from 0) and ``slot`` (gapless from 0 within a shard)."""
    docs = docs.drop("size", "shard", "slot")
    text = F.coalesce(F.col(text_col), F.lit(""))
    high, low, size = F.xxhash64(text), F.xxhash64(F.col(id_col)), F.octet_length(text) + F.lit(1).cast("bigint")
    keys = materialize(docs.select(high.alias("high"), low.alias("low"), size.alias("size")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    copies = keys.groupBy("high").agg(F.sum("size").alias("size")).where(F.col("size") * shards * LARGE_GROUP > total).collect()
    divisible = {r["high"] for r in copies if r["size"] * shards > total}
    large, shares = place_large_groups([(r["high"], r["size"]) for r in copies if r["high"] not in divisible], shards, total)
    table = F.broadcast(local_frame(docs.sparkSession, large, "high bigint, own int"))  # at most LARGE_GROUP rows a shard
    rest = keys.join(table, "high", "left_anti").select("high", "low", "size")
    splitters = [_split_key(k) for k in move_out_of_groups(rest, find_splitters(rest, shares), divisible)] if any(shares) else []

    def placed(h: Column, l: Column) -> Column:
        at = F.lit(0)
        for a, b in splitters:
            at = at + ((h > a) | ((h == a) & (l >= b))).cast("int")
        return at

    # A shard is numbered in groups small enough for one task each.
    groups = max(1, total // shards // group_bytes)
    group = F.pmod(F.xxhash64("high", "low", F.lit(1)), F.lit(groups)).cast("int")
    shard = F.coalesce("own", placed(F.col("high"), F.col("low")))
    counts = keys.join(table, "high", "left").select(shard.alias("_shard"), group.alias("_part")).groupBy(
        "_shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # The document travels in a column of its own, so its names can't clash with those used here.
    moved = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), high.alias("high"), low.alias("low"), size.alias("size"))
             .join(table, "high", "left").withColumns({"shard": shard, "part": group}))
    within = Window.partitionBy("shard", "part").orderBy("high", "low")
    return (moved.withColumn("row", F.row_number().over(within) - 1)
            .join(starts, (F.col("shard") == F.col("_shard")) & (F.col("part") == F.col("_part")))
            .select("doc.*", "size", "shard", (F.col("row") + F.col("_before")).alias("slot")))
