"""Pack tokenised documents into fixed-size training sequences by best fit.

``token_pieces`` turns documents into pieces of at most ``capacity`` tokens.
``pack`` plans over the histogram of piece lengths, which has at most
``capacity`` rows however large the corpus is: best fit decreasing places whole
groups of equal pieces at once. The plan becomes a table of slots, and pieces
take them by joining on their length and their rank within it.

Defined cases: a null or empty text is one piece holding only the end id. Equal
rows take different slots. An empty table packs into nothing. Columns beside
those named in the parameters pass through ``pack`` unchanged, except that
earlier ``sequence_id`` and ``offset`` columns are replaced.
"""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphprep.llm.bpe import SPLIT_PATTERN, safe_parts
from graphprep.session import local_frame, materialize

#: Words whose ids a worker remembers before it starts afresh.
CACHE_WORDS = 600_000
SLOTS_AT_ONCE = 100_000
_words = regex.compile(SPLIT_PATTERN).findall
#: Byte-level vocabularies write these bytes as themselves and number all others from character 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _PRINTED)}


class WordEncoder(dict):
    """Ids of a byte-level tokenizer file by word, each remembered once encoded.

    Words are the matches of the vocabulary's split pattern. Merges never cross
    them, so a text's ids are those of its words in order. The tokenizer's model
    encodes a word directly, at half the cost of its way through whole texts.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_file(tokenizer_file).model

    def __missing__(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        ids = self[word] = array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        found = []
        for part in safe_parts(text):
            if len(self) > CACHE_WORDS:
                self.clear()
            found.append(b"".join(map(self.__getitem__, _words(part))))
        return b"".join(found)


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids): every document's ids and ``end_id``, cut to ``capacity``.

    Only documents longer than ``capacity`` are cut; their first piece takes the
    remainder, so all others are full.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            rows, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                whole = encoder.encode(text or "") + end
                n = len(whole) // 4
                at, k = 0, 0
                while at < n:
                    size = n % capacity or capacity if k == 0 else capacity
                    rows.append(row)
                    piece.append(k)
                    start.append(at)
                    length.append(size)
                    ids.append(whole[4 * at:4 * (at + size)])
                    at, k = at + size, k + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                [id_col, "piece", "start", "length", "ids"])

    source = docs.select(id_col, text_col)
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids binary")


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit decreasing over counts: (length, first rank, count, first sequence, offset).

    Pieces ``first rank .. first rank + count - 1`` of a length go to consecutive
    sequences from ``first sequence`` on, at the same offset.
    """
    slots, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # space left: [(first sequence, count)]
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            space = min((r for r in room if r >= length and room[r]), default=None)
            if space is None:
                space = capacity
                opened = -(-left // (capacity // length))
                room[capacity].append((sequences, opened))
                sequences += opened
            first, count = room[space].pop()
            each = space // length
            # Whole sequences take as many pieces as fit; the last few pieces share one.
            n, layers = (min(count, left // each), each) if left >= each else (1, left)
            for k in range(layers):
                slots.append((length, rank, n, first, capacity - space + k * length))
                rank += n
            left -= n * layers
            room[space - layers * length].append((first, n))
            if n < count:
                room[space].append((first + n, count - n))
    return slots


def _ranked(pieces: DataFrame, histogram: dict[int, int], length_col: str, order: list[str]) -> DataFrame:
    """Add ``_rank``, counting from 0 within each length.

    Frequent lengths are numbered in groups of about the root of their count,
    so neither a group nor the list of groups becomes large.
    """
    spark = pieces.sparkSession
    groups = local_frame(spark, [(n, max(1, math.isqrt(c) // 4)) for n, c in histogram.items()],
                         "_length bigint, _groups bigint")  # at most ``capacity`` rows
    spread = F.pmod(F.xxhash64(*order), F.col("_groups"))
    placed = (pieces.join(F.broadcast(groups), F.col(length_col) == F.col("_length")).drop("_length")
              .withColumn("_group", spread).drop("_groups"))
    sizes = placed.groupBy(length_col, "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(length_col).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(length_col).alias("_length"), F.col("_group").alias("_g"),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(length_col, "_group").orderBy(*order)) - 1
    return (placed.withColumn("_rank", within)
            .join(starts, (F.col(length_col) == F.col("_length")) & (F.col("_group") == F.col("_g")))
            .withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_length", "_g", "_group", "_before"))


def pack(pieces: DataFrame, capacity: int = 1024, length_col: str = "length",
         order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    The pieces of a sequence lie side by side from offset 0. ``order`` names the
    columns that tell pieces apart.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}
    if any(n is None or not 0 < n <= capacity for n in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    runs = local_frame(pieces.sparkSession, plan_slots(histogram, capacity),
                       "length bigint, first bigint, n bigint, sequence bigint, offset bigint")
    blocks = runs.withColumn("from", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(SLOTS_AT_ONCE))))
    slots = blocks.withColumn("k", F.explode(F.sequence(
        F.col("from"), F.least(F.col("from") + SLOTS_AT_ONCE, F.col("n")) - 1))).select(
        F.col("length").alias("_length"), (F.col("first") + F.col("k")).alias("_slot"),
        (F.col("sequence") + F.col("k")).alias("sequence_id"), "offset")
    ranked = _ranked(pieces, histogram, length_col, list(order))
    # There is a slot for every piece: the short list of runs must not pass for a small table.
    return ranked.join(slots.hint("merge"), (F.col(length_col) == F.col("_length")) & (F.col("_rank") == F.col("_slot"))).drop(
        "_length", "_rank", "_slot")
