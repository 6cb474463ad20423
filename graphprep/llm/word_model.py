"""Score texts with a word-pair language model held in a log-frequency Bloom filter.

The filter stores how often each word and each pair of neighbouring words occurs
(Talbot and Osborne, "Smoothed Bloom filter language models", EMNLP 2007). A count
is rounded to a level, one more for each factor of ``LEVEL_BASE``, and an item
enters the filter once for each level up to its own. A lookup probes level after
level until one is missing, so a count is never taken for lower than its level.

The probability of word w after word h is (c(h w) + strength * p(w)) / (c(h) + strength)
with p(w) = (c(w) + 1) / (N + V + 1), where N tokens with V distinct ones were learned.

Tokens are the words between ASCII white space, with A-Z lower-cased, and one end
for each text, which is also what the first word follows. They travel as 64-bit
hashes. All texts are counted: the filter grows with the corpus. It is built in
segments of 1 MB, one task each, and broadcast in parts of ``PART_SEGMENTS`` at most;
with more segments the texts are read once for each part.

The exact word counts behind ``n_known`` and ``base_score`` come from two places:
those of the most frequent words (at most ``FREQUENT``) are broadcast, those of
all others are joined.

Defined cases: a null or empty text has one token, its end. Every row is scored,
also when ids are null or rows repeat. Without learned text every count is 0 and
both scores are 0 for one possible token. Columns besides id and text are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphprep.llm.slices import LOWER, mix, text_slices, word_keys, word_spans
from graphprep.session import materialize

LEVEL_BASE = 1.5
#: Bits that an item sets for each level.
PROBES = 6
SEGMENT_BITS = 1 << 23
#: Segments of pairs that are broadcast at once (1 MB each).
PART_SEGMENTS = 192
#: Largest number of words whose exact counts are broadcast.
FREQUENT = 1 << 18
#: Bytes of text that a task scores at once, beside its copy of the filter.
SLICE_BYTES = 1 << 20
#: Tokens that a task holds before it sends their counts on.
HELD_TOKENS = 1 << 21
#: One pair in so many is counted beforehand, which tells how large the filter must be.
SAMPLED = 1024

#: The key of an end; words have hashes.
END = np.int64(0)
#: Bytes of words: everything but ASCII white space.
_WORD = np.ones(256, dtype=bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: Smallest count of each level, and the mean of the counts that share it.
_LEVEL_FROM = np.unique(np.ceil(LEVEL_BASE ** np.arange(0, 100) - 1e-9))
_LEVEL_FROM = _LEVEL_FROM[_LEVEL_FROM < 2 ** 52]
_LEVEL_COUNT = np.concatenate([[0.0], (_LEVEL_FROM + np.append(_LEVEL_FROM[1:], 2.0 ** 52) - 1) / 2])


def token_keys(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of rows: (first row, key of every token, tokens before each row and in all)."""
    for low, _, data, rows in text_slices(texts, SLICE_BYTES):
        data = LOWER[data]
        starts, lengths, before = word_spans(data, rows, _WORD)
        before = before + np.arange(len(rows))  # each row's end is a token too
        keys = np.full(before[-1], END)
        words = np.ones(before[-1], dtype=bool)
        words[before[1:] - 1] = False
        keys[words] = word_keys(data, starts, lengths)
        yield low, keys, before


def _histories(keys: np.ndarray) -> np.ndarray:
    """What each token follows; the first of a text follows an end, like that of the text before."""
    return np.concatenate([[END], keys[:-1]])


def tallied(parts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(distinct keys, their counts), once for about HELD_TOKENS keys."""
    held, size = [], 0
    for keys in parts:
        held.append(keys)
        size += len(keys)
        if size >= HELD_TOKENS:
            yield np.unique(np.concatenate(held), return_counts=True)
            held, size = [], 0
    if size:
        yield np.unique(np.concatenate(held), return_counts=True)


def count_words(texts: DataFrame) -> DataFrame:
    """(pair, key, n): exact counts of all words, and of one pair in SAMPLED."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: list[np.ndarray] = []

        def words() -> Iterator[np.ndarray]:
            for batch in batches:
                for _, keys, _ in token_keys(batch.column(0)):
                    both = mix(_histories(keys), keys)
                    pairs.append(both[both % SAMPLED == 0])
                    yield keys

        def rows(pair: bool, found: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(found), pair)), pa.array(found), pa.array(n)], ["pair", "key", "n"])

        for found, n in tallied(words()):
            yield rows(False, found, n)
            yield rows(True, *np.unique(np.concatenate(pairs), return_counts=True))
            pairs.clear()

    return texts.mapInArrow(run, "pair boolean, key bigint, n bigint").groupBy("pair", "key").agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------------------
# The filter
# ---------------------------------------------------------------------------

def _bit_places(keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
    """The bits of an item within its segment, one array for each probe."""
    mixed = mix(keys, level).view(np.uint64)
    stride = mixed >> np.uint64(32) | np.uint64(1)
    for i in range(PROBES):
        yield ((mixed + np.uint64(i) * stride) & np.uint64(SEGMENT_BITS - 1)).view(np.int64)


def segments_of(counts: DataFrame, segments: int) -> DataFrame:
    """(segment, bits) of the filter that holds ``counts`` (key, n); a key may come in several rows.

    Every segment is one partition, and so one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy() for c in batch.columns] for batch in batches if batch.num_rows]
        if not parts:
            return
        segment, keys, n = (np.concatenate(x) for x in zip(*parts))
        keys, at = np.unique(keys, return_inverse=True)
        levels = np.searchsorted(_LEVEL_FROM, np.bincount(at, n), side="right")
        bits = np.zeros(SEGMENT_BITS, dtype=bool)
        for level in range(1, int(levels.max()) + 1):
            for place in _bit_places(keys[levels >= level], level):
                bits[place] = True
        packed = np.packbits(bits, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array(segment[:1]), pa.array([packed])], ["segment", "bits"])

    dealt = counts.select(F.pmod("key", F.lit(segments)).cast("int").alias("segment"), "key", "n")
    return dealt.repartitionById(segments, "segment").mapInArrow(run, "segment int, bits binary")


def segments_needed(items: float) -> int:
    """Segments in which ``items`` entries set about half of the bits."""
    return max(1, math.ceil(items * PROBES / math.log(2) / SEGMENT_BITS))


def gather_filter(rows: DataFrame, first: int, end: int) -> np.ndarray:
    """Segments ``first`` to ``end`` as one array; those without items are empty."""
    bits = np.zeros((end - first, SEGMENT_BITS // 8), dtype=np.uint8)
    for row in rows.where(F.col("segment").between(first, end - 1)).toLocalIterator():
        bits[row["segment"] - first] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def look_up(bits: np.ndarray, segment: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The count that each key's level stands for, 0 for a key that is not in the filter."""
    found = np.zeros(len(keys), dtype=np.int64)
    flat, left = bits.ravel(), np.arange(len(keys))
    for level in count(1):
        here = keys[left]
        start = segment[left] * SEGMENT_BITS
        inside = np.arange(len(left))
        for place in _bit_places(here, level):
            at = start[inside] + place[inside]
            inside = inside[(flat[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)]
        left = left[inside]
        if not len(left):
            return _LEVEL_COUNT[found]
        found[left] = level


# ---------------------------------------------------------------------------
# Scores
# ---------------------------------------------------------------------------

def _row_sums(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Sum of the values of each row; every row has at least its end."""
    return np.add.reduceat(values, before[:-1])


def score(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text",
          strength: float = 300.0) -> DataFrame:
    """Scores of every row from a model of the rows for which ``learned`` holds.

    (id, n_tokens, n_known, train_tokens, base_score, score): tokens, those among
    them that were learned, all learned tokens, and the log10 probability of the
    text under single words (exact counts) and under the pair model.
    """
    spark = docs.sparkSession
    texts = docs.where(learned).select(text_col)
    counts = materialize(count_words(texts))
    level = 1 + F.floor(F.log(F.col("n").cast("double")) / math.log(LEVEL_BASE))
    sizes = {r["pair"]: r for r in counts.groupBy("pair").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("keys"), F.sum(level).alias("items")).collect()}
    words = counts.where("NOT pair").select("key", "n")
    total, distinct = (sizes[False]["n"], sizes[False]["keys"]) if sizes else (0, 0)
    room = float(total + distinct + 1)

    word_segments = segments_needed(sizes[False]["items"] if sizes else 0)
    pair_segments = segments_needed(sizes[True]["items"] * SAMPLED if True in sizes else 0)
    word_bits = spark.sparkContext.broadcast(gather_filter(segments_of(words, word_segments), 0, word_segments))
    pair_rows = materialize(segments_of(_count_pairs(texts), pair_segments))
    # No more than FREQUENT words can each be a FREQUENT-th of all tokens.
    top = words.where(F.col("n") * FREQUENT >= total).toPandas().sort_values("key")
    frequent = spark.sparkContext.broadcast((top["key"].to_numpy(np.int64), top["n"].to_numpy(np.int64)))

    # Rows are told apart by id and text; equal rows have equal scores.
    source = docs.select(id_col, text_col, F.xxhash64(text_col))
    kind = source.schema[0].dataType.simpleString()
    scored = None
    for first in range(0, pair_segments, PART_SEGMENTS):
        end = min(first + PART_SEGMENTS, pair_segments)
        pair_bits = spark.sparkContext.broadcast(gather_filter(pair_rows, first, end))

        def run(batches: Iterator[pa.RecordBatch], first=first, end=end, pair_bits=pair_bits) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, keys, before in token_keys(batch.column(1)):
                    n = len(before) - 1
                    own, at = np.unique(keys, return_inverse=True)
                    seen = look_up(word_bits.value, np.mod(own, word_segments), own)
                    ahead, behind = np.concatenate([seen[at[keys == END][:1]], seen[at[:-1]]]), seen[at]
                    pairs = mix(_histories(keys), keys)
                    segment = np.mod(pairs, pair_segments)
                    here = np.flatnonzero((segment >= first) & (segment < end))
                    both = np.minimum(look_up(pair_bits.value, segment[here] - first, pairs[here]), ahead[here])
                    chance = np.zeros(len(keys))
                    chance[here] = np.log10((both + strength * (behind[here] + 1) / room) / (ahead[here] + strength))
                    columns = [batch.column(0).slice(low, n), batch.column(2).slice(low, n), pa.array(_row_sums(chance, before))]
                    yield _with_exact(columns, keys, before, own, at, frequent.value, first == 0)

        part = source.mapInArrow(run, f"id {kind}, digest bigint, score double, n_tokens bigint, n_known bigint, "
                                      "base double, rare array<bigint>, times array<bigint>")
        if first == 0:
            scored = materialize(part.withColumn("row", F.monotonically_increasing_id()))
        else:
            more = materialize(part.select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), F.col("score").alias("_score"))
                               .dropDuplicates(["_id", "_digest"]))
            scored = scored.join(more, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))).withColumn(
                "score", F.col("score") + F.col("_score")).drop("_id", "_digest", "_score")
        pair_bits.unpersist()

    rare = (scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("key"), F.col("times").alias("times"))))
            .join(words, "key").groupBy("row").agg(
                F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("_base")))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("_base", F.lit(0.0)) - F.col("n_tokens") * F.lit(math.log10(room))).alias("base_score"),
        "score")


def _with_exact(columns: list[pa.Array], keys: np.ndarray, before: np.ndarray, own: np.ndarray, at: np.ndarray,
                frequent: tuple[np.ndarray, np.ndarray], wanted: bool) -> pa.RecordBatch:
    """Add token counts, what the frequent words add to the base score, and all other words with their numbers."""
    names = ["id", "digest", "score", "n_tokens", "n_known", "base", "rare", "times"]
    rows = len(before) - 1
    if not wanted:
        return pa.RecordBatch.from_arrays([*columns, *(pa.nulls(rows, t) for t in (
            pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())))], names)
    listed, n = frequent
    place = np.minimum(np.searchsorted(listed, own), max(0, len(listed) - 1))
    known = listed[place] == own if len(listed) else np.zeros(len(own), dtype=bool)
    worth = np.where(known, np.log10((n[place] if len(listed) else 0) + 1.0), 0.0)
    # Each other word of a row once, with how often it stands there.
    rest = np.flatnonzero(~known[at])
    row = np.searchsorted(before, rest, side="right") - 1
    single, times = np.unique(row * len(own) + at[rest], return_counts=True)
    offsets = pa.array(np.searchsorted(single // len(own), np.arange(rows + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (own[single % len(own)], times)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(before)), pa.array(_row_sums(known[at].astype(np.int64), before)),
                                       pa.array(_row_sums(worth[at], before)), *lists], names)


def _count_pairs(texts: DataFrame) -> DataFrame:
    """(key, n) of all word pairs, summed within stretches of about HELD_TOKENS tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (mix(_histories(keys), keys) for batch in batches for _, keys, _ in token_keys(batch.column(0)))
        for keys, n in tallied(pairs):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(run, "key bigint, n bigint")
