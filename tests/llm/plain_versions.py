"""Plain Python versions of corpus operators, which compare every text with every other."""

from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

from graphprep.llm.groups import roots

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without_common_lines(texts, min_docs=10):
    """(remaining text, lines before, lines dropped) of every text."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    split = [(t or "").split("\n") for t in texts]
    seen = Counter(k for lines in split for k in {key(x) for x in lines})
    kept = [[x for x in lines if not (key(x) and seen[key(x)] >= min_docs)] for lines in split]
    return [("\n".join(k), len(lines), len(lines) - len(k)) for k, lines in zip(kept, split)]


def fingerprint(text):
    """64-bit majority fingerprint over runs of three words."""
    words = [w.encode() for w in (text or "").translate(LOWER).translate(str.maketrans(SPACE, " " * 6)).split(" ") if w]
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(bits, radius=3):
    """For each fingerprint the position of the first one that links lead to."""
    pairs = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= radius]
    a, b = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    return roots(len(bits), a, b).tolist()
