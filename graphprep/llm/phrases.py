"""Mine phrases whose words stand together more often than their parts would suggest.

Only the longest windows are counted: beside every word stand the words that follow
it in the same piece of text, padded with nulls at the piece's end. An occurrence of
a phrase begins at exactly one word, so ROLLUP over the window's columns sums the
windows to the counts of all shorter phrases, of single words and of each language.

Most windows of three words are unique. A Bloom filter of the frequent word pairs,
which never misses one, lets a window end before a rare pair, so few windows remain.
Its size is bounded: with very many pairs it lets more rare ones through, which
costs time but changes no count.

A phrase is cut in two at every place. The cut with the lowest score
floor(1,000,000 * a * a / (l * r)) counts, where a, l and r are the occurrences of the
phrase and of its two parts. A phrase is dropped if a longer candidate around it is
nearly as frequent.

Defined cases: a null text has no words, a null language is ``und``. Repeated rows
count each time. Ties in the final order go to the more frequent phrase, then to
the smaller one in byte order. An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from graphprep.llm.slices import LOWER, mix, text_slices, word_keys, word_spans
from graphprep.llm.word_model import SLICE_BYTES, gather_filter, look_up, segments_needed, segments_of, tallied
from graphprep.session import materialize

#: Characters that end a piece; no phrase reaches over one.
BREAKS = b".,;:!?\n\x0b\f\r"
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(BREAKS)] = True
#: Bytes of words: all others but space and tab.
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False
#: Largest size of the filter of frequent pairs, in MB.
FILTER_SEGMENTS = 32
SCALE = 1_000_000


def _linked_words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For slices of rows (lang, text): (lower-cased bytes, start and length of each word, its language's
    number, the key of it and the next word in the same piece, whether there is such a next word)."""
    spoken = batch.column(0).fill_null("und").dictionary_encode()
    names = np.array([xxh3_64_intdigest(x) for x in spoken.dictionary.to_pylist()], dtype=np.uint64).view(np.int64)
    for low, high, data, rows in text_slices(batch.column(1), SLICE_BYTES):
        data = LOWER[data]
        starts, lengths, before = word_spans(data, rows, _WORD)
        row = np.repeat(np.arange(low, high), np.diff(before))
        lang = spoken.indices.to_numpy()[row]
        piece = np.cumsum(_BREAK[data], dtype=np.int32)[starts]
        linked = np.append((row[1:] == row[:-1]) & (piece[1:] == piece[:-1]), False)[:len(row)]
        keys = word_keys(data, starts, lengths)
        yield data, starts, lengths, lang, mix(mix(keys, np.roll(keys, -1)), names[lang]), linked


def _frequent_pairs(docs: DataFrame, min_count: int) -> np.ndarray:
    """A filter, of FILTER_SEGMENTS MB at most, that has all word pairs with ``min_count`` occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (keys[linked] for batch in batches for *_, keys, linked in _linked_words(batch))
        for keys, n in tallied(pairs):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    counted = docs.mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    frequent = materialize(counted.where(F.col("n") >= min_count).select("key", F.lit(1).cast("bigint").alias("n")))
    segments = min(FILTER_SEGMENTS, segments_needed(frequent.count()))
    return gather_filter(segments_of(frequent, segments), 0, segments)


def _windows(docs: DataFrame, longest: int, min_count: int) -> DataFrame:
    """(lang, w1 ... w<longest>, n): every word with those that follow it in its piece.

    A window ends early, padded with nulls, where two neighbours are not in the
    filter of frequent pairs: no phrase with ``min_count`` occurrences holds them.
    """
    filter_bits = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(docs, min_count))
    columns = [f"w{k}" for k in range(1, longest + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = filter_bits.value
        for batch in batches:
            spoken = batch.column(0).fill_null("und").dictionary_encode().dictionary
            for data, starts, lengths, lang, pairs, linked in _linked_words(batch):
                if not len(starts):
                    continue
                on = np.flatnonzero(linked)
                on = on[look_up(bits, np.mod(pairs[on], len(bits)), pairs[on]) > 0]
                follows = np.zeros(len(starts) + longest, dtype=bool)
                follows[on] = True
                # How many words each window holds, and a key of them all.
                size, key, open_ = np.ones(len(starts), dtype=np.int64), mix(word_keys(data, starts, lengths), lang), np.ones(len(starts), dtype=bool)
                for k in range(longest - 1):
                    open_ = open_ & follows[k:k + len(starts)]
                    size += open_
                    key[open_] = mix(key[open_], np.roll(pairs, -k)[open_])
                _, at, n = np.unique(key, return_index=True, return_counts=True)
                kept = np.repeat(starts, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(0, np.cumsum(lengths))), pa.py_buffer(data[kept]))
                leads = [words.take(pa.array(np.minimum(at + k, len(starts) - 1), mask=size[at] <= k)).cast(pa.string()) for k in range(longest)]
                yield pa.RecordBatch.from_arrays([spoken.take(pa.array(lang[at])), *leads, pa.array(n)], ["lang", *columns, "n"])

    return docs.mapInArrow(run, "lang string, " + ", ".join(f"{c} string" for c in columns) + ", n bigint")


def phrase_counts(docs: DataFrame, longest: int = 3, min_count: int = 10, text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """(lang, size, phrase, n) of all phrases of up to ``longest`` words with ``min_count`` occurrences.

    Size 0 is a language's number of words, whatever it is.
    """
    columns = [f"w{k}" for k in range(1, longest + 1)]
    texts = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    windows = _windows(texts, longest, min_count).groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    # The longest phrases are the windows themselves. Both branches read one shuffle, as this
    # condition needs the count: a plain null test would move below the shuffle in one of them.
    full = windows.where(F.col("n") * F.col(columns[-1]).isNotNull().cast("int") >= min_count).select(
        "lang", F.lit(longest).alias("size"), F.concat_ws(" ", *columns).alias("phrase"), "n")
    # Bit k of the grouping id is set if a column was summed over.
    shorter = windows.rollup("lang", *columns[:-1]).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    size = F.lit(longest - 1) - F.length(F.regexp_replace(F.bin("summed"), "0", ""))
    last = F.get(F.array(F.lit(""), *columns[:-1]), F.col("size"))
    shorter = shorter.withColumn("size", size).where(
        (F.col("size") == 0) | ((F.col("size") > 0) & last.isNotNull() & (F.col("n") >= min_count)))
    return full.unionByName(shorter.select("lang", "size", F.concat_ws(" ", *columns[:-1]).alias("phrase"), "n"))


def mine_phrases(docs: DataFrame, longest: int = 3, min_count: int = 10, top: int = 2000, cover_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words: lang, rank, phrase, a, l, r, n, score.

    A candidate goes if a longer one holds it and has at least ``cover_percent`` of its occurrences.
    """
    counts = materialize(phrase_counts(docs, longest, min_count, text_col, lang_col))
    parts = counts.where("size > 0").select("lang", "phrase", "n")
    candidates = counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def joined(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    # A part occurs at least as often as the phrase, so it is among the counted ones.
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"),
        joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    cuts = (cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(parts.toDF("lang", "right", "r"), ["lang", "right"]))
    a, l, r = (f"CAST({c} AS DECIMAL(15,0))" for c in "alr")  # products of these stay exact
    cuts = cuts.withColumn("score", F.expr(f"(CAST({SCALE} AS DECIMAL(7,0)) * {a} * {a}) DIV ({l} * {r})"))
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select(
        "lang", "phrase", "cut.*")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda first: joined(first, size))))
    around = (candidates.where(F.size("words") > 2).select("lang", F.col("a").alias("around"), F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < cover_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return best.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
