"""Near duplicates and vector search against searches of all pairs."""

import random
import re

import numpy as np
import pandas as pd

import corpus_pipeline
from motionlens.llm import near_duplicates, packing, vector_search
from motionlens.llm.shared import mark_likely
from motionlens.llm.tokens import counter


def _texts() -> list[tuple]:
    """Texts with exact copies, copies of copies, short texts and odd rows."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(10_000)}" for _ in range(120)]
    rows = []
    for k in range(60):
        words = list(base)
        for _ in range(draw.randrange(1, 5)):
            words[draw.randrange(len(words))] = f"x{k}"
        rows.append(" ".join(words))
    rows += [rows[0]] * 5 + [rows[0].upper().replace(" ", "\n")] + ["one two", "ONE\ttwo", "one", "", None, " \n"]
    rows += [" ".join(f"u{draw.randrange(10**6)}" for _ in range(50)) for _ in range(20)]
    numbered = [(k + 1, text, "x") for k, text in enumerate(rows)]
    return [*numbered, numbered[2], (None, rows[0], "x")]


def _components(rows: list[tuple]) -> dict[int, int]:
    sets = {}
    for number, text, _ in rows:
        words = (text or "").lower().split()
        sets[number] = {tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    label = {k: k for k in sets if k is not None}
    for a in label:
        for b in label:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_components_equal_a_search_of_all_pairs(spark, monkeypatch):
    rows = _texts()
    documents = spark.createDataFrame(rows, "doc_id long, text string, node string")
    expected = _components(rows)
    for size in (400_000, 1_000):
        monkeypatch.setattr(near_duplicates, "SLICE_SHINGLES", size)
        found = near_duplicates.find_duplicates(documents).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    names = sorted((r.doc_id for r in kept.collect()), key=lambda k: (k is None, k))
    assert names == [*sorted(set(expected.values())), None]


def _linked(order: list[int], probes: set[int]) -> int:
    """How many sets of connected rows a chain of revisions, each similar to the next only, forms."""
    sets = {k: np.arange(k * 10, k * 10 + 100, dtype=np.uint64).tobytes() for k in order}
    links = near_duplicates.confirmed_links(pd.DataFrame(
        {"node": order, "probe": [k in probes for k in order], "shingles": [sets[k] for k in order]}))
    root = dict(zip(links["a"], links["b"]))
    return len({root.get(k, k) for k in order})


def test_chains_stay_whole_when_another_set_takes_the_lead():
    assert _linked([2, 3, 5, 6, 4, 1, 7], set(range(1, 8))) == 1


def test_rows_outside_reach_the_connected_ones_through_each_other():
    assert _linked([1, 3, 2], {2, 3}) == 1


def test_similar_nodes_meet_in_buckets_whose_ends_are_unlike_them(spark, monkeypatch):
    draw = np.random.default_rng(2)
    sketches = draw.integers(-2**63, 2**63, (40, 8))
    sketches[21] = sketches[20] ^ 1
    sketches[30:33] = sketches[30] ^ np.array([[0], [2**6 - 1], [2**12 - 1]])
    rows = [(k, k, 9, [7], s.tolist()) for k, s in enumerate(sketches)]
    nodes = spark.createDataFrame(
        rows, "node long, doc_id long, n_shingles int, bands array<long>, sketch array<long>")
    for size in (50_000, 12):
        monkeypatch.setattr(near_duplicates, "TILE_ROWS", size)
        found = near_duplicates._groups(nodes).collect()
        assert {r.node: r.component for r in found} == {20: 20, 21: 20, 30: 30, 31: 30, 32: 30}


def test_dropping_copies_needs_one_python_process_per_task(spark):
    documents = spark.createDataFrame(_texts(), "doc_id long, text string, source string")
    plan = near_duplicates.keep_one_of_each(documents)._jdf.queryExecution().executedPlan().toString()
    steps = [part.count("ArrowEvalPython") for part in re.split("Exchange|Scan", plan)]
    assert max(steps) == 1


def test_marked_rows_hold_all_wanted_ids_and_few_others(spark):
    rows = spark.range(-500, 20_000).selectExpr("if(id = 7, null, id) as id")
    marked = mark_likely(rows, "id", rows.where("id % 100 = 0"), "likely")
    assert marked.columns == ["id", "likely"] and marked.count() == 20_500
    assert marked.where("id % 100 = 0 and not likely").count() == 0
    assert marked.where("id % 100 != 0 and likely").count() < 20


def test_no_documents_have_no_copies(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.find_duplicates(none).count() == 0
    assert near_duplicates.keep_one_of_each(none).count() == 0


def test_neighbours_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TREE_VECTORS", 200)
    monkeypatch.setattr(vector_search, "PAGE_VECTORS", 10)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(900, 6)).round(1)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (5002, [float("nan")] * 6), (None, [1.0] * 6),
           (5003, [float("inf")] * 6), (0, rows[0][1]), (7000, [3.0, 4.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = vector_search.integer_vectors(table)
    found = vector_search.nearest(whole, whole.where("vec_id % 100 = 0"), 10).collect()
    ids = np.array([*range(900), 0])
    points = np.floor(1024 * np.vstack([vectors, vectors[:1]])).astype(int)
    expected = []
    for at in np.flatnonzero(ids % 100 == 0):
        scores = points @ points[at]
        best = [k for k in np.lexsort((ids, -scores)) if k != at][:10]
        expected += [(ids[at], rank, ids[k], scores[k]) for rank, k in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_products_beyond_a_long_become_its_limits():
    big = np.array([[2**62, 2**62]])
    assert vector_search.products(big, np.array([[4, 4], [-4, -4], [1, 0]])).tolist() == [
        [2**63 - 1, -(2**63), 2**62]]


def test_pipeline_keeps_clean_documents_and_columns(spark, tmp_path):
    draw = random.Random(5)
    text = lambda: " ".join(draw.choice(["stone", "river", "cloud", "light", "paper"]) + str(draw.randrange(999))
                            for _ in range(40))
    leaked, clean = text(), [text() for _ in range(12)]
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(
        [*clean, clean[0] + " end", f"before {leaked} after", "", "123", None, "a password=hunter22 b"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents = docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
    kept = {r.doc_id: r for r in docs.collect()}
    assert sorted(kept) == [*range(12), 17]
    assert kept[17].text == "a [secret] b" and kept[17].n_chars == 12
    packed = corpus_pipeline.run(spark, str(tmp_path))
    packed = packed.collect()
    assert {r.doc_id for r in packed} == {*kept}
    ids = {r.doc_id: r.tokens for r in packed}
    library = counter(packing.read_ranks(None), packing.PATTERN).library
    assert {k: library.decode(v[:-1]) for k, v in ids.items()} == {k: r.text for k, r in kept.items()}
    assert all(len(r.tokens) == r.n_tokens and r.tokens[-1] == library.n_vocab for r in packed)
    empty = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
