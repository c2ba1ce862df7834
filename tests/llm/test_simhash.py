"""Fingerprints and their groups against plain calculations over all pairs."""

import random

import numpy as np
import pytest
import xxhash

from motionlens.llm import simhash


def _plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\v", " ").split(" ")
    words = [w for part in words for w in part.replace("\n", " ").replace("\t", " ").split(" ") if w]
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def _groups(prints, ids):
    root = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and root[a] != root[b]:
                root = [root[b] if r == root[a] else r for r in root]
    return [min((i for i, r in zip(ids, root) if r == own and i is not None), default=None) for own in root]


def _texts():
    draw = random.Random(4)
    rows = []
    for k in range(30):
        words = [f"Wört{draw.randrange(900)}" for _ in range(draw.choice((80, 400)))]
        rows.append(" ".join(words))
        for _ in range(3):
            changed = list(words)
            changed[draw.randrange(len(words))] = f"x{k}"
            rows.append("\n".join(changed))
    return rows + ["", None, " \t\n", "one", "ONE", "one two", "one two three", "a b c d", rows[0]]


@pytest.mark.parametrize("crowded", [1 << 14, 8])
def test_groups_equal_a_search_of_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    texts = _texts()
    ids = [None if k == 5 else k % 100 for k in range(len(texts))]
    rows = list(zip(ids, texts, ids))
    found = simhash.find_close_copies(spark.createDataFrame(rows, "doc_id long, text string, node long")).collect()
    prints = [_plain_fingerprint(t) for t in texts]
    expected = sorted(zip([i if i is not None else -1 for i in ids], prints, _groups(prints, ids)))
    assert len({g for _, _, g in expected}) < len(texts) - 30
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.node % 2**64, r.component_id) for r in found) == expected


def test_close_pairs_equal_counted_distances():
    draw = np.random.default_rng(3)
    values = draw.integers(0, 2**64, 300, np.uint64, endpoint=False)
    values[100:] = values[:200] ^ (np.uint64(1) << draw.integers(0, 64, 200, np.uint64))
    for monkey_cells in (simhash.CELLS, 64):
        simhash_cells, simhash.CELLS = simhash.CELLS, monkey_cells
        pairs = set(zip(*map(np.ndarray.tolist, simhash.close_pairs(values))))
        simhash.CELLS = simhash_cells
        assert pairs == {(a, b) for b in range(300) for a in range(b)
                         if int(values[a] ^ values[b]).bit_count() <= 2}


def test_thirds_cover_the_other_bits_once():
    for fixed in (0, -1 << 40, 5):
        parts = [mask & ~fixed for mask in simhash.thirds(fixed)]
        assert sum(p % 2**64 for p in parts) == ~fixed % 2**64
        assert all(mask & fixed == fixed for mask in simhash.thirds(fixed))


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.find_close_copies(none).count() == 0
