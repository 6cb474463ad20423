"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphprep.llm import (
    bpe, cells, licenses, lines, neighbours, packing, sharding, simhash, token_files, toxicity,
)
from graphprep.llm.groups import roots
from plain_versions import fingerprint, near_groups, without_common_lines

DOC = "doc_id bigint, text string, size string, ids string"  # the last two clash with columns that operators add


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Words made up for the test, with copies, near copies, odd white space, nulls and one long text."""
    rng = random.Random(3)
    words = ["Arbor", "belo", "cantu", "dörmi", "Étude", "fango", "glim,", "hosk.", "ilp!!", "中文", "j k", "😀"]
    rows = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    rows = ["\n".join(["  Shared LINE\t", r, "shared line"]) if i % 3 == 0 else r for i, r in enumerate(rows)]
    base = " ".join(rng.choices(words, k=400))
    return [None, "", "\n", " \n ", *rows, *[rows[1]] * 12, base, base + " belo", " ".join(rng.choices(words, k=30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    frame = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOC)
    return frame.repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOC)


def test_common_lines_match_a_plain_count(docs, none, texts):
    got = {r["doc_id"]: r for r in lines.drop_common_lines(docs).collect()}
    assert len(got) == len(texts)
    for i, (kept, n_lines, n_dropped) in enumerate(without_common_lines(texts)):
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == (kept, n_lines, n_dropped)
        assert got[i]["size"] == "x"
    assert lines.drop_common_lines(none).count() == 0


def test_simhash_components_match_all_pairs(docs, none, texts):
    bits = [fingerprint(t) for t in texts]
    want = near_groups(bits)
    got = {r["id"]: (r["bits"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (b, c) for i, (b, c) in enumerate(zip(bits, want))}
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("count", [10, 1 << 20, 1 << 30, 1 << 40])
def test_fingerprints_in_reach_share_a_mask(count):
    masks = simhash.shard_masks(count, 3)
    rng = random.Random(count)
    for _ in range(300):
        flipped = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(m & flipped == 0 for m in masks)


def test_large_shards_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 7)
    rng = random.Random(5)
    # Made-up fingerprints around three centres, so shards exceed the lowered limit.
    bits = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in (0, 1 << 40, 0xFFFF << 20)
                   for _ in range(60)})
    monkeypatch.setattr(simhash, "fingerprint", lambda text, *_: text.cast("bigint"))
    docs = spark.createDataFrame([(i, str(b if b < 1 << 63 else b - (1 << 64))) for i, b in enumerate(bits)], "doc_id bigint, text string")
    want = near_groups(bits)
    got = {r["id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert got == dict(enumerate(want))


def test_bpe_round_trip_and_cut_texts(docs, none, texts):
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    encoding = bpe.load_encoding(ranks)
    got = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()}
    for i, t in enumerate(texts):
        assert bytes(got[i]["decoded"]).decode() == (t or "")
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == encoding.encode_ordinary(t or "")
        assert sum((encoding.encode_ordinary(p) for p in bpe.safe_parts(t or "", 5)), []) == encoding.encode_ordinary(t or "")
    assert bpe.encode(none, ranks).count() == 0


@pytest.mark.parametrize("space", [" ", "\n", "\t \u3000"])
def test_very_long_white_space(spark, space):
    """Three million characters of white space between words and at the end; shorter runs compare with the library."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    texts = ["a" + space * (3_000_000 // len(space)) + end for end in ("b c", "")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: bytes(r["decoded"]).decode() for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()}
    assert got == dict(enumerate(texts))
    encoding, spaces = bpe.load_encoding(ranks), bpe.load_encoding(ranks, bpe.ONE_MATCH)
    for before, after in (("a", " b"), ("a", "b"), (".", ""), ("\n", "\t!")):
        text = before + space * (bpe.LONG_SPACE // len(space) + 1) + after
        assert np.frombuffer(bpe.encode_text(encoding, spaces, text), "<u4").tolist() == encoding.encode_ordinary(text)


def test_words_encode_like_whole_texts(texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    encoder = packing.WordEncoder(tokenizer("byte_bpe_50k.json"))
    # Every character beside letters, digits, marks and white space shows how each library classes it.
    signs = [chr(c) for c in range(0x32400) if not 0xD800 <= c < 0xE000]
    odd = ["".join(f"a{c}1{c}! {c} \n{c}" for c in signs[i:i + 1000]) for i in range(0, len(signs), 1000)]
    for text in [*filter(None, texts), *odd, "it's  <|endoftext|>\n\n\n \tx \n ", "a" * 300]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, none, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    pieces = packing.token_pieces(docs, tokenizer("byte_bpe_50k.json"), capacity=64)
    rows = packing.pack(pieces, 64).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(by_doc.setdefault(r["doc_id"], [])) and (r["piece"] == 0 or r["length"] == 64)
        by_doc[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert by_doc == {i: plain.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    for places in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(by_sequence) <= 1.02 * sum(map(len, by_doc.values())) / 64 + 1
    assert packing.pack(packing.token_pieces(none, tokenizer("byte_bpe_50k.json"))).count() == 0


def test_shards_share_bytes_evenly(docs, none, spark):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "one text for a third of all rows")
                                    .otherwise(F.repeat(F.lit("ab"), (F.col("id") % 50).cast("int"))).alias("text"))
    rows = sharding.shard_by_bytes(many, 8, group_bytes=2000).collect()
    size, slots = Counter(), {}
    for r in rows:
        assert r["size"] == len(r["text"]) + 1
        size[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len({r["doc_id"] for r in rows}) == len(rows) == 4000
    assert max(size.values()) - min(size.values()) < 0.02 * sum(size.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(docs, 4).count() == docs.count()
    assert sharding.shard_by_bytes(none, 4).count() == 0


def test_only_groups_larger_than_a_shard_are_split(spark):
    """Copies made up for the test: many small groups, some of a tenth to nine tenths of a shard, one of several shards."""
    sizes = [*[3] * 900, 60, 90, 200, 350, 420, 3000]
    rows = [(i, f"text {g} " + "x" * 40, "h", "l", "i") for i, g in enumerate(g for g, n in enumerate(sizes) for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, high string, low string, own string").repartition(7)
    found = sharding.shard_by_bytes(docs, 14)
    assert found.columns == [*docs.columns, "size", "shard", "slot"]
    where, size = {}, Counter()
    for r in found.collect():
        where.setdefault(r["text"], set()).add(r["shard"])
        size[r["shard"]] += r["size"]
        assert (r["high"], r["low"], r["own"]) == ("h", "l", "i")
    assert [t.split()[1] for t, s in where.items() if len(s) > 1] == ["905"]
    assert sum(size.values()) == sum(len(r[1]) + 1 for r in rows)
    assert max(size.values()) - min(size.values()) < 0.04 * sum(size.values()) / 14


def test_common_lines_keep_every_other_column(spark):
    docs = spark.createDataFrame([(i, "same\nown", i, "t", "p", "d") for i in range(12)],
                                 "doc_id bigint, text string, _id bigint, _text string, _parts string, _doc string")
    found = lines.drop_common_lines(docs, min_docs=13).select(*docs.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, docs.collect()))


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(700, 32))
    x[300:500] = x[0] + 0.35 * rng.normal(size=(200, 32))  # one crowded direction
    x[500:540] = x[1]
    x = x.astype(np.float32)
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0], []]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(4).cache(), unit @ unit.T, len(odd)


def test_neighbours_match_exact_search(vectors):
    frame, cosine, _ = vectors
    index = neighbours.build_index(frame)
    rows = neighbours.search(index, F.col("id") % 20 == 0, k=5).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        assert r["score"] == pytest.approx(cosine[r["query_id"], r["id"]], abs=1e-12)
        got.setdefault(r["query_id"], []).append(r["id"])
    assert sorted(got) == list(range(0, 700, 20))
    hits = 0
    for q, found in got.items():
        scores = np.round(cosine[q], 12)
        scores[q] = -2
        hits += len(set(found) & set(np.lexsort((np.arange(700), -scores))[:5].tolist()))
    assert hits >= 0.98 * 5 * len(got)
    few = neighbours.build_index(frame.where("vec_id < 3"))
    assert neighbours.search(few, F.col("id") == 0).count() == 2
    assert neighbours.search(neighbours.build_index(frame.limit(0)), F.col("id") == 0).count() == 0


@pytest.mark.parametrize("spread", [5.0, None])
def test_similar_vectors_match_all_pairs(vectors, spread, monkeypatch):
    monkeypatch.setattr(cells, "BLOCK_ROWS", 50)
    monkeypatch.setattr(cells, "STRIP_ROWS", 7)
    frame, cosine, odd = vectors
    near = cosine >= 0.9
    np.fill_diagonal(near, False)
    a, b = np.nonzero(near)
    want = roots(700, a, b)
    got = {r["id"]: r for r in cells.near_duplicates(frame, spread=spread, cell_rows=60).collect()}
    assert len(got) == 700 + odd
    assert [got[i]["n_links"] for i in range(700)] == near.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(700)] == want.tolist()
    assert all(got[i]["kept"] == (got[i]["component_id"] == i) for i in got)
    assert all(got[1000 + i]["n_links"] == 0 and got[1000 + i]["kept"] for i in range(odd))
    assert cells.near_duplicates(frame.limit(0)).count() == 0


@pytest.mark.parametrize("strip", [1, 64, 1000])
def test_links_of_one_and_of_two_blocks(strip, monkeypatch):
    monkeypatch.setattr(cells, "STRIP_ROWS", strip)
    rng = np.random.default_rng(4)
    x = cells.unit(rng.normal(size=(300, 3)))
    copies = rng.integers(1, 5, size=300)
    near = x @ x.T >= 0.97
    np.fill_diagonal(near, False)
    count, label = cells._links(x, x, copies, copies, True, 0.97)
    assert count.tolist() == (near @ copies).tolist()
    assert label.tolist() == roots(300, *np.nonzero(near)).tolist()
    near[:120, :120] = near[120:, 120:] = False
    count, label = cells._links(x[:120], x[120:], copies[:120], copies[120:], False, 0.97)
    assert count.tolist() == (near @ copies).tolist()
    assert label.tolist() == roots(300, *np.nonzero(near)).tolist()


def test_similar_vectors_that_vary_in_few_directions(spark):
    rng = np.random.default_rng(8)
    x = (rng.normal(size=(1500, 3)) @ rng.normal(size=(3, 64))).astype(np.float32)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>")
    got = {r["id"]: r["n_links"] for r in cells.near_duplicates(frame, cell_rows=150).collect()}
    assert sum(got.values()) == near.sum() - len(x)


def test_license_wordings_with_changes(spark):
    mit = licenses.LICENSE_TEXTS[2][1]
    changed = mit.replace("publish, ", "").replace("furnished", "given")
    rows = [(1, "Intro é.\nReleased under the MIT License.\nMore."), (2, "x " * 50 + changed + " tail"), (3, None), (4, ""),
            (5, "The license office is open to the public."), (6, "Licensed under CC BY-NC 4.0. " * 2)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    text = dict(rows)
    assert all(text[r["doc_id"]][r["start"]:r["end"]] == r["found"] for r in got)
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(1, "MIT"), (2, "MIT"), (6, "CC-BY-NC-4.0"), (6, "CC-BY-NC-4.0")]
    long = next(r for r in got if r["doc_id"] == 2)
    assert 0.95 < long["coverage"] < 1 and long["found"].startswith("Permission is") and long["found"].endswith("Software")


def plain_alignment(text, wording, begin, band):
    """Cell by cell: (matched, -first word, last word) of the best alignment ending on each diagonal."""
    width, none = 2 * band + 1, (0, 0, -1)
    score = [none] * width
    for row, word in enumerate(wording):
        new = list(score)
        for d in range(width):
            at = begin + row + d - band
            best = max(score[d], score[d + 1] if d + 1 < width else none, new[d - 1] if d else none)
            if 0 <= at < len(text) and text[at] == word:
                matched, first, _ = score[d]
                best = max(best, (matched + 1, first if matched else -at, at))
            new[d] = best
        score = new
    matched, first, last = max(score, key=lambda s: (s[0], s[1] - s[2]))
    return matched, -first, last


def test_alignment_equals_one_computed_cell_by_cell():
    rng = np.random.default_rng(6)
    for _ in range(400):
        words = rng.integers(2, 12)
        text, wording = rng.integers(0, words, rng.integers(0, 40)), rng.integers(1, words, rng.integers(1, 25))
        begin, band = int(rng.integers(-30, 45)), int(rng.integers(1, 9))
        plain = plain_alignment(text.tolist(), wording.tolist(), begin, band)
        assert licenses.align(text, wording, begin, band) == plain
        assert licenses.align(text, wording, begin, band, plain[0]) == plain


def test_rights_notices_and_whole_licenses():
    index = licenses.LicenseIndex(licenses.LICENSE_TEXTS)
    found = lambda text: [index.names[f[0]] for f in index.find(text.encode(), 0.8)]
    assert found("Some text.\nAll rights reserved.\nMore.") == ["all-rights-reserved"]
    bodies = [(name, text) for name, text in licenses.LICENSE_TEXTS if len(text) > 5000]
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "MPL-2.0", "EPL-2.0"} <= {name for name, _ in bodies}
    for name, text in bodies:
        words = text.split()
        changed = " ".join(w for i, w in enumerate(words) if i % 400)  # a few words left out
        assert found("Preface. " + changed + " End.") == [name]
    for name, text in licenses.LICENSE_TEXTS:
        assert name in found(text)


@pytest.mark.parametrize("ranges", [True, False])
def test_token_files_count_documents_over_blocks(spark, tmp_path, ranges, monkeypatch):
    if not ranges:
        monkeypatch.setattr(token_files, "_opens", lambda path: False)
    rng = random.Random(4)
    for name, tail in (("a", 0), ("b", 7)):
        sizes = [rng.choice([0, 1, 3, 40, 900]) for _ in range(80)]
        tokens = sum(([rng.randint(1, 9) for _ in range(n)] + [60_000] for n in sizes), []) + [1] * tail
        (tmp_path / name).write_bytes(np.array(tokens, dtype="<u2").tobytes())
        rows = token_files.document_lengths(spark, str(tmp_path / name), 60_000, block_bytes=64).orderBy("document").collect()
        assert [r["n_tokens"] for r in rows] == sizes + [tail] * bool(tail)
        assert [r["document"] for r in rows] == list(range(len(rows)))
        assert [r["closed"] for r in rows] == [True] * 80 + [False] * bool(tail)
        assert [r["start"] for r in rows] == [sum(sizes[:i]) + i for i in range(len(rows))]


def test_token_file_above_two_gigabytes(spark, tmp_path):
    with open(tmp_path / "large file", "wb") as file:  # all but the separators is a hole that takes no disk space
        for at in (5, (1 << 30) + 7):
            file.seek(2 * at)
            file.write((60_000).to_bytes(2, "little"))
    rows = token_files.document_lengths(spark, str(tmp_path), 60_000, block_bytes=1 << 24).orderBy("document").collect()
    assert [(r["start"], r["n_tokens"], r["closed"]) for r in rows] == [(0, 5, True), (6, (1 << 30) + 1, True)]


def test_toxicity_on_held_out_texts(spark):
    # Abusive stems and all other words are made up for the test.
    rng = random.Random(6)
    word = lambda: "".join(rng.choices(["ba", "ne", "ti", "lo", "ru", "ka", "mi"], k=rng.randint(1, 4)))
    rows, labels = [], []
    for i in range(900):
        words = [word() for _ in range(rng.randint(5, 80))]
        toxic = i % 6 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grobbix", "snarfle"]) + word())
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    rows += [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    seen = docs.where("doc_id < 600")
    model = toxicity.learn(seen, spark.createDataFrame(labels + [(5, None), (6, 1)], "doc_id bigint, toxic int"))
    got = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model)).collect()}
    wrong = sum((got[i] >= 0.7) != bool(y) for i, y in labels if i >= 600)
    assert wrong <= 6 and got[1000] == got[1001] < 0.7 and all(0 <= s <= 1 for s in got.values())
    assert toxicity.learn(seen, spark.createDataFrame([], "doc_id bigint, toxic int")) is None
    assert docs.select(toxicity.toxicity(F.col("text"), None).alias("s")).agg(F.max("s")).first()[0] == 0.0


def test_toxicity_far_inside_unspaced_text():
    # The abusive word and all other text are made up for the test.
    rng = random.Random(9)
    run = lambda: "".join(rng.choices("天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往", k=60))
    clean = [run().encode() for _ in range(200)]
    toxic = [(run() + "坏坏虫" + run()).encode() for _ in range(100)]
    model = toxicity.train([(t, 1) for t in toxic[:50]] + [(t, 0) for t in clean[:50]], clean[50:150] + toxic[50:60], 0.7, 0.1)
    score = toxicity.scorer(model)
    assert min(map(score, toxic[60:])) >= 0.7 > max(map(score, clean[150:]))
