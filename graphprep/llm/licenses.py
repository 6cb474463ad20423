"""Find licence wordings in documents, also where words were changed or left out.

Every wording is cut into runs of three words. Of each few neighbouring runs the
one with the smallest hash enters an inverted index (winnowing, Schleimer et
al., SIGMOD 2003), so any long enough stretch of a wording holds an indexed run.
Runs of a document found in the index name the wording and the place where it
would begin. There the two are aligned word by word within a band, which gives
the matched share of the wording and the span it covers. Whole licences share
common phrases with any text, so places with fewer known runs than the least
share needs are not aligned.

Defined cases: null and empty texts contain nothing. A wording that occurs
several times is reported each time. Of overlapping finds the one with the most
matched words stays; on a tie the fuller, then the earlier wording. Other
columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from graphprep.llm.license_texts import LICENSE_TEXTS

RUN_WORDS = 3
WINDOW = 2
BAND = 8
#: Bytes as they are compared: A-Z lower-cased, ASCII signs as spaces, all others unchanged.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


class LicenseIndex:
    """Winnowed runs of all wordings, by word number."""

    def __init__(self, texts: list[tuple[str, str]]):
        self.names = [name for name, _ in texts]
        self.words: dict[bytes, int] = {}
        self.wordings = [np.array([self.words.setdefault(w, len(self.words) + 1) for w in plain_words(t.encode())])
                         for _, t in texts]
        self.base = len(self.words) + 1
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, wording in enumerate(self.wordings):
            runs = self.codes(wording)
            rank = [zlib.crc32(int(r).to_bytes(8, "little")) for r in runs]
            chosen = {min(range(s, min(s + WINDOW, len(runs))), key=lambda i: (rank[i], -i))
                      for s in range(max(1, len(runs) - WINDOW + 1)) if len(runs)}
            for at in sorted(chosen):
                self.runs[int(runs[at])].append((number, at))
        self.keys = np.array(sorted(self.runs), dtype=np.int64)

    def codes(self, numbers: np.ndarray) -> np.ndarray:
        """One integer for each run of words; 0 where a word is in no wording."""
        n = len(numbers) - RUN_WORDS + 1
        if n < 1:
            return np.zeros(0, dtype=np.int64)
        parts = [numbers[k:k + n].astype(np.int64) for k in range(RUN_WORDS)]
        code = np.zeros(n, dtype=np.int64)
        for p in parts:
            code = code * self.base + p
        return np.where(np.minimum.reduce(parts) > 0, code, 0)

    def find(self, text: bytes, min_coverage: float) -> list[tuple[int, int, float, int, int]]:
        """(wording, matched words, coverage, first word, last word) of every find, in text order."""
        numbers = np.array(list(map(self.words.get, words := plain_words(text), [0] * len(words))), dtype=np.int64)
        codes = self.codes(numbers)
        hits = np.flatnonzero(codes)
        place = np.minimum(np.searchsorted(self.keys, codes[hits]), len(self.keys) - 1)
        hits = hits[self.keys[place] == codes[hits]] if len(self.keys) else hits[:0]
        starts: dict[int, list[int]] = defaultdict(list)
        for at in hits.tolist():
            for wording, place in self.runs[int(codes[at])]:
                starts[wording].append(at - place)
        found = []
        for wording, begins in starts.items():
            size = len(self.wordings[wording])
            # Narrower than a short wording, so repeats stay apart; wider for whole licences, where small changes add up.
            band = min(max(BAND, size // 200), max(1, size // 4))
            least = least_runs(size, min_coverage, band)
            last = None
            begins.sort()
            for begin in begins:
                if last is not None and begin - last <= band:
                    continue  # the band around the earlier start covers this one
                if least > 1 and bisect_right(begins, begin + band) - bisect_left(begins, begin - band) < least:
                    continue
                last = begin
                matched, first, end = align(numbers, self.wordings[wording], begin, band, math.ceil(min_coverage * size - 1e-9))
                coverage = matched / size
                if coverage >= min_coverage:
                    found.append((wording, matched, coverage, first, end))
        kept: list[tuple[int, int, float, int, int]] = []
        for f in sorted(found, key=lambda f: (-f[1], -f[2], f[0], f[3])):
            if all(f[4] < k[3] or f[3] > k[4] for k in kept):
                kept.append(f)
        return sorted(kept, key=lambda f: f[3])


def least_runs(size: int, min_coverage: float, band: int) -> int:
    """Fewest indexed runs that stay whole where enough of a wording of ``size`` words is matched.

    Every word left out or changed, and up to ``2 * band`` added ones, part the
    matched words into stretches. Each stretch may lose the runs at its ends.
    """
    matched = math.ceil(min_coverage * size - 1e-9)
    stretches = size - matched + 1 + 2 * band
    return max(1, (matched - stretches * (RUN_WORDS + WINDOW - 2)) // WINDOW)


#: An alignment is one integer: matched words, then how early it begins, then its last word, so that the largest is the best.
_FIELD = 21
_ONE_MATCH = 1 << 2 * _FIELD
_LOW = (1 << _FIELD) - 1


def align(text: np.ndarray, wording: np.ndarray, begin: int, band: int = BAND, least: int = 0) -> tuple[int, int, int]:
    """Most words matched in order within ``band`` of the diagonal at ``begin``, and the span of the match.

    All places in the band are computed at once for each word of the wording. Of
    alignments with equally many words, the one that begins first counts. Where fewer
    than ``least`` words of the wording stand anywhere in their band, nothing is aligned.
    """
    width, start = 2 * band + 1, begin - band
    place = np.arange(len(wording))[:, None] + np.arange(width)
    around = np.zeros(len(wording) + width, dtype=np.int64)  # 0 is no word of any wording
    a, b = max(start, 0), min(start + len(around), len(text))
    if a < b:
        around[a - start:b - start] = text[a:b]
    same = around[place] == wording[:, None]
    if np.count_nonzero(same.any(axis=1)) < least:
        return 0, 0, -1
    extended = np.where(same, _ONE_MATCH + place + 1, 0)
    begun = np.where(same, _ONE_MATCH + (_LOW - place << _FIELD) + place + 1, 0)
    best, new = np.zeros(width, dtype=np.int64), np.zeros(width, dtype=np.int64)
    for more, fresh in zip(extended, begun):
        np.bitwise_and(best, ~_LOW, out=new)
        np.add(new, more, out=new)
        np.maximum(new, fresh, out=new)
        np.maximum(new, best, out=new)
        np.maximum(new[:-1], best[1:], out=new[:-1])
        np.maximum.accumulate(new, out=new)
        best, new = new, best
    found = [(s >> 2 * _FIELD, _LOW - (s >> _FIELD & _LOW), (s & _LOW) - 1) for s in best.tolist()]
    matched, first, last = max(found, key=lambda f: (f[0], -f[1] - f[2]))
    return (matched, start + first, start + last) if matched else (0, 0, -1)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_coverage: float = 0.8,
                  texts: list[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """(id, license, wording, coverage, matched_words, start, end, found) for every find.

    ``wording`` is the position in ``texts``, ``start`` and ``end`` are character
    positions in the document and ``found`` is the text between them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(texts)
        for batch in batches:
            out = []
            for row, text in enumerate(batch.column(1).cast(pa.large_binary()).to_pylist()):
                finds = index.find(text, min_coverage) if text else []
                if finds:
                    ends = _word_spans(text)
                for wording, matched, coverage, first, last in finds:
                    a, b = ends[first][0], ends[last][1]
                    start, found = len(text[:a].decode()), text[a:b].decode()
                    out.append((row, index.names[wording], wording, coverage, matched, start, start + len(found), found))
            columns = list(zip(*out)) if out else [[] for _ in range(8)]
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
            rows, *rest = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), *rest],
                [id_col, "license", "wording", "coverage", "matched_words", "start", "end", "found"])

    source = docs.select(id_col, text_col)
    return source.mapInArrow(run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, license string, wording int, "
                                  "coverage double, matched_words int, start bigint, end bigint, found string")


def _word_spans(text: bytes) -> list[tuple[int, int]]:
    """Byte positions of the words of a text."""
    solid = np.frombuffer(b" " + text.translate(_PLAIN) + b" ", dtype=np.uint8)
    gap = np.isin(solid, [32, 9, 10, 11, 12, 13])
    change = np.flatnonzero(gap[1:] != gap[:-1])
    return list(zip(change[::2].tolist(), change[1::2].tolist()))
