"""Phrases, language-model scores and resampling against plain Python versions, on small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphprep.llm import phrases, resampling, word_model

DOC = "doc_id bigint, text string, lang string, n bigint, score string, words string"  # the last three clash with result columns
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Word salad made up for the test: nulls, repeats, odd white space, long words and one long text."""
    rng = random.Random(7)
    words = ["Arbor", "belo", "cantu", "dörmi", "Étude", "fango", "glim,", "hosk.", "ilp!!", "中文", "j\tk", "x" * 200, "\x1f", "\xa0"]
    texts = [" ".join(rng.choices(words, weights=range(14, 0, -1), k=rng.randint(1, 80))) for _ in range(150)]
    texts += [None, "", " \n\t ", ".,;", "\x0b\r", *[texts[0]] * 20, " ".join(rng.choices(words, k=40_000))]
    return [(None if i == 5 else i, t, [None, "en", "fr", "und"][i % 4]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "s", "w") for r in rows], DOC).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOC)


def plain_phrases(rows, longest, min_count, top, percent):
    n, f = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    around = Counter()
    for (lang, *words), a in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                around[(lang, *words[i:i + k])] = max(around[(lang, *words[i:i + k])], a)
    result = []
    for lang in n:
        own = []
        for p, a in found.items():
            if p[0] == lang and not (around[p] and 100 * around[p] >= percent * a):
                cuts = [(1_000_000 * a * a // (f[p[:k + 1]] * f[(lang, *p[k + 1:])]), k) for k in range(1, len(p) - 1)]
                score, k = min(cuts)
                own.append((-score, -a, " ".join(p[1:]).encode(), f[p[:k + 1]], f[(lang, *p[k + 1:])]))
        result += [(lang, i + 1, w.decode(), -a, l, r, n[lang], -s) for i, (s, a, w, l, r) in enumerate(sorted(own)[:top])]
    return sorted(result)


@pytest.mark.parametrize("longest,top", [(3, 2000), (4, 25)])
def test_phrases_match_a_plain_count(docs, none, rows, longest, top):
    got = phrases.mine_phrases(docs, longest=longest, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain_phrases(rows, longest, 10, top, 50)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 50
    assert phrases.mine_phrases(none).count() == 0


def test_phrase_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    a, l, r = 10 ** 14 - 1, 10 ** 14 + 12_345, 10 ** 14 + 77
    counts = spark.createDataFrame([("en", 0, "", 9 * r), ("en", 1, "x", l), ("en", 1, "y", r), ("en", 2, "x y", a)],
                                   "lang string, size int, phrase string, n bigint")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: counts)
    assert phrases.mine_phrases(counts).first()["score"] == 1_000_000 * a * a // (l * r)


def tokens(text):
    return [*re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER)), ""]


@pytest.mark.parametrize("frequent,part", [(1 << 18, 192), (8, 1)])
def test_language_model_matches_plain_counts(docs, none, rows, monkeypatch, frequent, part):
    """With few broadcast words, and with a filter in several parts, the scores stay the same."""
    monkeypatch.setattr(word_model, "FREQUENT", frequent)
    monkeypatch.setattr(word_model, "PART_SEGMENTS", part)
    if part == 1:
        monkeypatch.setattr(word_model, "segments_needed", lambda items: 3)
    learned = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))
    single, pairs = Counter(), Counter()
    for i, text, _ in rows:
        if i is not None and i % 3:
            t = tokens(text)
            single.update(t)
            pairs.update(zip(["", *t], t))
    total = sum(single.values())
    room = total + len(single) + 1
    got = word_model.score(docs, learned).collect()
    assert len(got) == len(rows)
    want = {i: tokens(text) for i, text, _ in rows}
    for r in got:
        t = want[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(w in single for w in t), total)
        assert math.isclose(r["base_score"], sum(math.log10((single[w] + 1) / room) for w in t), rel_tol=1e-9)
        exact = sum(math.log10((pairs[h, w] + 300 * (single[w] + 1) / room) / (single[h] + 300)) for h, w in zip(["", *t], t))
        assert abs(r["score"] - exact) < 0.1 * len(t)  # counts are rounded to levels
    assert word_model.score(none, learned).count() == 0
    nothing = word_model.score(docs, F.lit(False))
    assert nothing.agg(F.max("n_known"), F.min("base_score"), F.max("base_score")).first() == (0, 0, 0)


def test_filter_never_misses_a_level(spark):
    keys = np.random.default_rng(1).integers(-2 ** 62, 2 ** 62, 5000)
    n = np.arange(1, 5001)
    counts = spark.createDataFrame(list(zip(keys.tolist(), n.tolist())) * 2, "key bigint, n bigint")
    bits = word_model.gather_filter(word_model.segments_of(counts, 2), 0, 2)
    found = word_model.look_up(bits, np.mod(keys, 2), keys)
    assert (np.abs(found / (2 * n) - 1) < 0.35).mean() > 0.99 and (found > 1.3 * n).all()
    others = keys + 1
    assert (word_model.look_up(bits, np.mod(others, 2), others) > 0).mean() < 0.01


def test_crc_of_overlapping_spans():
    rng = np.random.default_rng(2)
    data = rng.integers(0, 256, 300_000).astype(np.uint8)
    lengths = np.concatenate([[1, 63, 64, 65, 128, 4096, 150_000], rng.integers(1, 300, 500)])
    starts = rng.integers(0, 150_000, len(lengths))
    want = [zlib.crc32(data[s:s + n].tobytes()) for s, n in zip(starts, lengths)]
    assert resampling.crc32_spans(data, starts, lengths).tolist() == want


@pytest.mark.parametrize("order", [1, 3])
def test_resampling_matches_a_plain_draw(spark, docs, none, rows, order):
    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 1000
                            for k in range(1, order + 1) for i in range(len(words) - k + 1)]

    target = spark.createDataFrame([("belo dörmi belo",), (None,), ("Cantu",)], "text string")
    corpus, wanted = Counter(), Counter()
    for _, text, _ in rows:
        corpus.update(features(text)[1])
    for text in ("belo dörmi belo", "Cantu"):
        wanted.update(features(text)[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 1000) / ((corpus[b] + 1) * (wanted.total() + 1000))))
            for b in range(1000)]
    want, drawn = [], []
    for i, text, _ in rows:
        n, found = features(text)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((i, n, len(found), weight, score))
        if n >= 20:
            drawn.append((-score, -1 if i is None else i))
    got = resampling.resample(docs, target, order=order, buckets=1000, percent=30).collect()
    key = lambda r: -1 if r[0] is None else r[0]
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(want, key=key)
    ranks = sorted((r["rank"], key(r)) for r in got if r["rank"])
    assert ranks == [(k + 1, i) for k, (_, i) in enumerate(sorted(drawn)[:len(drawn) * 30 // 100])]
    assert resampling.resample(none, target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == len(rows)
