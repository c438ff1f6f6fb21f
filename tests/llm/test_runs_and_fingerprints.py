"""Periodic runs and fingerprint groups against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from tidepool.llm import fingerprints
from tidepool.llm.periodic_runs import collapse_runs, find_runs, run_digests


def plain_runs(words, least_words, least_repeats):
    """All runs by trying every period at every place."""
    found = []
    for p in range(1, len(words) // least_repeats + 1):
        same = "".join("=" if a == b else " " for a, b in zip(words, words[p:]))
        for m in re.finditer("=+", same):
            stretch = words[m.start() : m.end() + p]
            shorter = any(stretch[q:] == stretch[:-q] for q in range(1, p))
            if len(stretch) >= max(least_words, least_repeats * p) and not shorter:
                found.append((m.start(), len(stretch), p))
    return sorted(found)


@pytest.mark.parametrize("least", [(24, 3), (4, 2), (1, 2), (7, 4)])
def test_runs_equal_brute_force(least):
    rng = random.Random(7)
    for _ in range(700):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 70))]
        a, p = rng.randint(0, 40), rng.randint(1, 9)
        words = [words[i if i < a else a + (i - a) % p] for i in range(len(words)) if a + p <= len(words)]
        assert find_runs(np.array(words, np.int64), *least) == plain_runs(words, *least)


def test_collapsed_texts_and_digests(spark):
    texts = [None, "", " \n", "one", "Buy now! " * 12, "a " * 50_000, "x" * 300_000, "intro " + "la li " * 20 + "end\n" + "na\t" * 30, "é é " * 30]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts + texts[4:5])], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert [tuple(r) for r in got[7].runs] == [(1, 40, 2), (42, 30, 1)]
    assert [got[i].collapsed for i in range(6)] == ["", "", "", "one", "Buy now!", "a"]
    assert (got[7].collapsed, got[8].collapsed, got[9].collapsed) == ("intro la li end na", "é é", "Buy now!")
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert tuple(digests[7])[:6] == (7, 2, 42, 30, 1, 30_000) and tuple(digests[0])[1:6] == (0, None, None, None, None)
    assert digests[7].runs_sha256 == hashlib.sha256(b"1,40,2\n42,30,1\n").hexdigest()
    assert digests[0].runs_sha256 == digests[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert digests[8].collapsed_sha256 == hashlib.sha256("é é".encode()).hexdigest()
    assert run_digests(docs.limit(0)).count() == 0


def plain_fingerprint(text):
    words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, distance):
    """Smallest index that leads to each of ``values``."""
    root = list(range(len(values)))
    while True:
        new = [min(root[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= distance) for a in values]
        if new == root:
            return root
        root = new


@pytest.mark.parametrize("block", [16_384, 20])
def test_fingerprint_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(fingerprints, "BLOCK", block)
    rng = random.Random(8)
    texts = [None, "", "\t", "one", "ONE", "two words", "x" * 200_000, "w " * 50_000]
    for _ in range(12):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 20, 150]))]
        for _ in range(rng.randint(1, 25)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = f"n{rng.randrange(20)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint long")
    want = list(map(plain_fingerprint, texts))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.link_fingerprints(docs).collect()}
    assert got == {i: (f"{f:016x}", root) for i, (f, root) in enumerate(zip(want, components(want, 4)))}
    assert fingerprints.link_fingerprints(docs.limit(0)).count() == 0


def test_links_of_crowded_and_distant_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 30)
    rng = random.Random(9)
    flipped = lambda value, bits: value ^ sum(1 << b for b in rng.sample(range(64), bits))
    centre = rng.getrandbits(64)
    values = [centre, *(flipped(centre, rng.randint(1, 6)) for _ in range(250)), *(rng.getrandbits(64) for _ in range(50))]
    values += [flipped(values[rng.randrange(len(values))], rng.randint(3, 5)) for _ in range(150)]
    values = list(dict.fromkeys(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    for distance in (1, 4, 5):
        table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
        links = [(signed.index(r.a), signed.index(r.b)) for r in fingerprints._links(table, distance).collect()]
        root = list(range(len(values)))
        for _ in values:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        while root != (root := [root[r] for r in root]):
            pass
        assert root == components(values, distance)
