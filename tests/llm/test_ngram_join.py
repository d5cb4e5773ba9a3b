"""The n-gram join against all pairs of sets, with odd rows. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tradebook.llm import ngram_join


def shingles(text, size):
    words = (text or "").lower().split()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def components(texts, size, likeness):
    sets = {k: shingles(t, size) for k, t in texts.items()}
    root = {k: k for k in sets}
    for b in sorted(sets):
        for a in sorted(sets):
            if a < b and sets[a] and likeness[1] * len(sets[a] & sets[b]) >= likeness[0] * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k]) for k in sets}


def corpus():
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("bdklmnrt") + draw.choice("aeiou") for _ in range(3))
    licence = [word() for _ in range(60)]
    texts, number = {}, 0
    for _ in range(40):  # families of edited copies, most of them around the limit, with a common passage
        base = [word() for _ in range(draw.choice([12, 50, 200, 700]))] + licence * draw.randint(0, 1)
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, len(base) // 35 + 1)):
                copy[draw.randrange(len(copy))] = word()
            number += 1
            texts[number] = " ".join(copy)
    texts |= {1000: None, 1001: "", 1002: " \n ", 1003: "one two", 1004: "One  two", 1005: "the " * 4000, 1006: "the " * 90, 1007: " ".join(licence)}
    return texts


@pytest.mark.parametrize(("size", "likeness"), [(5, (80, 100)), (2, (1, 2))])
def test_all_links_are_found(spark, size, likeness):
    texts = corpus()
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, tile string").repartition(5)
    found = ngram_join.joined_documents(docs, size, likeness).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == components(texts, size, likeness)


def test_large_tiles_and_odd_tables(spark, monkeypatch):
    """Tiles of more documents than a task compares, a null id, repeated rows and an empty table."""
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 3)
    monkeypatch.setattr(ngram_join, "_leader_pairs", lambda sets: spark.createDataFrame([], "a long, b long"))
    base = [f"word{k}" for k in range(60)]
    rows = [(k, " ".join([*base[:k], "new", *base[k:]])) for k in range(30)] + [(None, "a b c d e f"), (40, "x y"), (40, "x y")]
    found = ngram_join.joined_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found.collect() if r["doc_id"] != 0) == [(0, None), *((k, 0) for k in range(1, 30)), (40, 40), (40, 40)]
    assert ngram_join.joined_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bitmaps_never_overstate_the_difference():
    draw = np.random.default_rng(2)
    for size in (3, 150, 900, 30_000):
        a = draw.integers(0, 2**63, size, dtype=np.uint64)
        b = np.concatenate([a[: size * 2 // 3], draw.integers(0, 2**63, size // 5, dtype=np.uint64)])
        x, y = ngram_join.folded([ngram_join.bitmap(a), ngram_join.bitmap(b)])
        assert np.unpackbits(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_bitmaps_tell_sets_below_the_limit():
    """Of pairs of short documents that share at most 76 % of their members, hardly any pair is left to compare exactly."""
    draw = np.random.default_rng(4)
    for size in (40, 146, 250):
        common, left = int(size * 2 * 0.76 / 1.76), 0
        for _ in range(200):
            a = draw.integers(0, 2**63, size, dtype=np.uint64)
            b = np.concatenate([a[:common], draw.integers(0, 2**63, size - common, dtype=np.uint64)])
            x, y = ngram_join.folded([ngram_join.bitmap(a), ngram_join.bitmap(b)], ngram_join.TILE_BITS)
            left += ngram_join.may_be_alike((np.array(size), np.array(size)), np.unpackbits(x ^ y).sum(dtype=np.int64), (80, 100))
        assert left < 20
