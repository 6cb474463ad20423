"""Draw documents whose words are distributed like those of a target set.

Data selection by importance resampling (Xie et al., NeurIPS 2023): every run of
up to ``order`` words is hashed into one of ``buckets`` by its CRC-32. A bucket's
gain is the smoothed log ratio of its share in the target to its share in the
corpus. A document's weight is the sum of its features' gains, and the documents
with the highest weight plus Gumbel noise are drawn, without replacement.

CRC-32 is affine: a feature's value is the exclusive or of one table entry for
each byte, chosen by the byte and its distance from the feature's end, and of a
constant for the length. Whole batches are hashed that way. Features longer than
the table are cut in blocks, and each block's value is advanced over the bytes
behind it by doubling steps.

Defined cases: a null text has no words and the weight 0. Repeated rows are drawn
each for itself; equal scores go to the smaller id, then in any order. An id that
is null hashes like an empty one and comes first among equals. With an empty
corpus nothing is returned; with an empty target the gains come from the corpus
alone. Columns besides id and text are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphprep.llm.slices import LOWER, SLICE_BYTES, text_slices, word_spans
from graphprep.operators.edges import with_positions

#: Bytes that the position table covers; longer features are folded from blocks of this size.
BLOCK = 64

#: Bytes of words: digits, lower-case letters and everything outside ASCII.
_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


# ---------------------------------------------------------------------------
# CRC-32 of many spans at once
# ---------------------------------------------------------------------------

def _advance(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Apply a linear map of 32-bit values, given as one table for each of the four bytes."""
    return (tables[0][values & 255] ^ tables[1][values >> 8 & 255]
            ^ tables[2][values >> 16 & 255] ^ tables[3][values >> 24])


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(what a byte adds by its distance from the end, the start value after 0 to BLOCK - 1 bytes, block steps).

    Step t advances a value over BLOCK * 2^t bytes.
    """
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    by_distance, start = [step], [np.uint32(0xFFFFFFFF)]
    for _ in range(BLOCK - 1):
        by_distance.append(step[by_distance[-1] & 255] ^ by_distance[-1] >> 8)
        start.append(step[start[-1] & 255] ^ start[-1] >> 8)
    over = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(BLOCK):
        over = step[over & 255] ^ over >> 8
    steps = [over]
    for _ in range(34):
        steps.append(_advance(steps[-1], steps[-1]))
    return np.stack(by_distance), np.array(start, dtype=np.uint32), steps


def _over_blocks(values: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Each value advanced over its number of whole blocks."""
    _, _, steps = _crc_tables()
    for t in range(int(blocks.max(initial=0)).bit_length()):
        far = np.flatnonzero(blocks >> t & 1)
        values[far] = _advance(steps[t], values[far])
    return values


def crc32_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every span of ``data``; spans hold at least one byte and may overlap."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint32)
    by_distance, start_value, _ = _crc_tables()
    # Blocks are counted from a span's end, so its first block may be short.
    count = (lengths + BLOCK - 1) // BLOCK
    first = np.cumsum(count) - count
    behind = np.repeat(first + count, count) - 1 - np.arange(count.sum())
    size = np.full(len(behind), BLOCK)
    size[first] = lengths - (count - 1) * BLOCK
    values = np.empty(len(behind), dtype=np.uint32)
    ends = np.repeat(starts + lengths, count) - behind * BLOCK
    room = np.cumsum(size)
    cuts = np.searchsorted(room, np.arange(SLICE_BYTES, room[-1] + SLICE_BYTES, SLICE_BYTES))
    low = 0
    for high in np.unique(np.minimum(cuts + 1, len(size))):
        sizes, offsets = size[low:high], room[low:high] - size[low:high]
        distance = np.repeat(room[low:high], sizes) - 1 - np.arange(offsets[0], room[high - 1])
        found = by_distance[distance, data[np.repeat(ends[low:high], sizes) - 1 - distance]]
        values[low:high] = np.bitwise_xor.reduceat(found, offsets - offsets[0])
        low = high
    whole = np.bitwise_xor.reduceat(_over_blocks(values, behind), first)
    return whole ^ _over_blocks(start_value[lengths % BLOCK], lengths // BLOCK) ^ np.uint32(0xFFFFFFFF)


# ---------------------------------------------------------------------------
# Words and features
# ---------------------------------------------------------------------------

def feature_buckets(texts: pa.Array, order: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of rows: (first row, words of each row, bucket of each feature, row of each feature)."""
    for low, high, data, rows in text_slices(texts):
        data = LOWER[data]
        starts, lengths, before = word_spans(data, rows, _WORD)
        row = np.repeat(np.arange(low, high), np.diff(before))
        found, owner = [crc32_spans(data, starts, lengths) % np.uint32(buckets)], [row]
        if order > 1 and len(starts):
            # The words again, each with one space behind it.
            begin = np.cumsum(lengths + 1) - lengths - 1
            spaced = np.full(begin[-1] + lengths[-1] + 1, 0x20, dtype=np.uint8)
            at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            spaced[np.repeat(begin, lengths) + at] = data[np.repeat(starts, lengths) + at]
            for n in range(2, order + 1):
                run = np.flatnonzero(row[n - 1:] == row[:max(0, len(row) - n + 1)])
                found.append(crc32_spans(spaced, begin[run], begin[run + n - 1] + lengths[run + n - 1] - begin[run]) % np.uint32(buckets))
                owner.append(row[run])
        yield low, np.diff(before), np.concatenate(found), np.concatenate(owner)


def count_buckets(docs: DataFrame, text_col: str = "text", order: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall in each bucket; every task sends one row a bucket at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, found, _ in feature_buckets(batch.column(0), order, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(text_col).mapInArrow(run, "bucket bigint, n bigint")
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    size = float(len(corpus))
    ratio = ((target + 1.0) * (corpus.sum() + size)) / ((corpus + 1.0) * (target.sum() + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
          order: int = 1) -> DataFrame:
    """(id, n_words, n_features, weight) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(3))
            for low, n, found, owner in feature_buckets(batch.column(1), order, len(gains)):
                words[low:low + len(n)] = n
                features += np.bincount(owner, minlength=batch.num_rows)
                # Sums of doubles are exact here: gains are small whole numbers.
                weight += np.bincount(owner, gains[found], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (words, features, weight))], [id_col, "n_words", "n_features", "weight"])

    source = docs.select(id_col, text_col)
    return source.mapInArrow(run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, "
                                  "n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 1,
             buckets: int = 10_000, percent: int = 10, min_words: int = 20, seed: int | str = 2024) -> DataFrame:
    """Every document with its weight, its noisy ``score`` and its ``rank`` among those drawn (else null).

    ``percent`` of the documents with at least ``min_words`` words are drawn. The
    noise comes from a hash of ``seed`` and the id, so a run repeats exactly.
    """
    gains = bucket_gains(count_buckets(docs, text_col, order, buckets), count_buckets(target, text_col, order, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    score = F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = weigh(docs, gains, id_col, text_col, order).withColumns(
        {"score": score, "_enough": F.col("n_words") >= min_words, "_down": -score})
    ranked = with_positions(scored, ["_down", id_col], ["_enough"], name="_place")
    drawn = ranked.where("_enough").count() * percent // 100
    return ranked.select(id_col, "n_words", "n_features", "weight", "score",
                         F.when(F.col("_enough") & (F.col("_place") <= drawn), F.col("_place")).alias("rank"))
