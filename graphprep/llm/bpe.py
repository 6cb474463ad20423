"""Byte-level BPE encoding and decoding of whole texts with the tiktoken library.

The vocabulary is a rank file (one base64 token and its rank a line) that every
worker reads from ``rank_file``. Token ids travel as binary columns of
little-endian unsigned integers, 32 bits wide unless ``width`` says otherwise.

A long text is cut where a space or newline follows other text. No token of the
split pattern reaches over such a place, so the parts' ids join to the ids of
the whole text, and memory stays bounded by one part. A very long run of white
space, which the pattern can't be matched against at once, is one match of it, up
to the last character if other text follows; it is encoded by itself.

Defined cases: a null text encodes like an empty one, to no ids. Null ids decode
to no bytes. An unknown id raises an error. Columns beside the id are ignored.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Pre-tokenisation of the byte-level vocabularies this module reads.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 1 << 17
#: Rows that a task converts at once, which bounds its Python memory.
ROWS_AT_ONCE = 256
_SAFE = re.compile(r"\S(?=[ \n])")
#: Unicode's white space, as the split pattern has it, and a run of it that is encoded by itself.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = 1 << 16
#: A split pattern that takes a whole text as one match.
ONE_MATCH = r"(?s).+"
_LONG_SPACE = re.compile(f"[{WHITE_SPACE}]{{{LONG_SPACE},}}")


@lru_cache(maxsize=4)
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN):
    """The tiktoken encoding of a rank file, without special tokens."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts of at least ``size`` characters that encode independently."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size - 1)
        if cut is None:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def separate_spaces(text: str) -> Iterator[tuple[str, bool]]:
    """The text in parts, with whether a part is a very long run of white space."""
    start = 0
    for run in _LONG_SPACE.finditer(text):
        yield text[start:run.start()], False
        # The last character may belong to the word behind it.
        start = run.end() - (run.end() < len(text))
        yield text[run.start():start], True
    yield text[start:], False


def encode_text(encoding, spaces, text: str | None, width: int = 4) -> bytes:
    """The text's ids; ``spaces`` encodes very long white space as one match."""
    return b"".join(np.array((spaces if space else encoding).encode_ordinary(part), dtype=f"<u{width}").tobytes()
                    for piece, space in separate_spaces(text or "") for part in ([piece] if space else safe_parts(piece)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN, width: int = 4) -> DataFrame:
    """(id, ids) with the token ids of every whole text, ``width`` bytes each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, spaces = load_encoding(rank_file, pattern), load_encoding(rank_file, ONE_MATCH)
        for batch in _slices(batches):
            ids = pa.array([encode_text(encoding, spaces, t, width) for t in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], [id_col, "ids"])

    source = docs.select(id_col, text_col)
    return source.mapInArrow(run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, ids binary")


def decode(tokens: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(id, ids, decoded) with the raw bytes that the ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file, pattern)
        for batch in _slices(batches):
            raw = [encoding.decode_bytes(np.frombuffer(b or b"", dtype="<u4").tolist())
                   for b in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(raw, pa.binary())], [id_col, "ids", "decoded"])

    source = tokens.select(id_col, ids_col)
    return source.mapInArrow(
        run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, ids binary, decoded binary")
