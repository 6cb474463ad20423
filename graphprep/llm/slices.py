"""Words of Arrow text columns, found and hashed by numpy in slices of bounded size.

A task's Python memory is bounded by one slice, or by one text that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

#: Maps A-Z to a-z and leaves all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Longer words are hashed one by one.
LONG_WORD = 512
#: Bytes of text that a task handles at once; a single longer text is one slice.
SLICE_BYTES = 1 << 22


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, their UTF-8 bytes, where each row starts and the last ends); nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def word_spans(data: np.ndarray, rows: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length) of every run of ``letters``, and how many runs come before each entry of ``rows``."""
    inside = np.concatenate([[False], letters[data], [False]])
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A word ends with its row, also where the next row begins with a word.
    borders = rows[1:-1]
    joined = borders[inside[borders] & inside[borders + 1]]
    opens[joined] = closes[joined] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends - starts, np.searchsorted(starts, rows)


def mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of two 64-bit numbers."""
    x = a.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ np.asarray(b).astype(np.int64).view(np.uint64) + np.uint64(0xD1B54A32D192ED03)
    for _ in range(2):
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(32)).view(np.int64)


def word_keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word: its length, then eight bytes after eight bytes."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    # Eight bytes from every place on, as one number.
    eight = np.ndarray((len(data) + 1,), dtype="<i8", buffer=padded, strides=(1,))
    first_bytes = np.array([(1 << 8 * k) - 1 for k in range(8)] + [2 ** 64 - 1], dtype=np.uint64).view(np.int64)
    keys = lengths.astype(np.int64)
    left = np.flatnonzero(lengths <= LONG_WORD)
    done = 0
    while len(left):
        rest = lengths[left] - done
        keys[left] = mix(eight[starts[left] + done] & first_bytes[np.minimum(rest, 8)], keys[left])
        left = left[rest > 8]
        done += 8
    for i in np.flatnonzero(lengths > LONG_WORD):
        keys[i] = np.array([xxh3_64_intdigest(data[starts[i]:starts[i] + lengths[i]])], dtype=np.uint64).view(np.int64)[0]
    return keys
