"""Benchmark decontamination: documents that repeat passages of test items.

Test items are cut into windows of ten words.  Documents are scanned against a
hash set of the windows; a match of hashes counts once the words themselves
agree.  The windows travel to the tasks in slices of bounded size, one pass over
the documents each, so a large benchmark takes more passes and not more memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.llm.shared import map_texts, table

WINDOW = 10
#: Items in one slice.  A text of a few hundred words makes about 30 kB of windows.
SLICE_ITEMS = 5_000
#: Digits, a-z and all characters beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased and punctuation dropped; none for a null text."""
    return WORD.findall((text or "").encode().lower())


class Windows:
    """The windows of some test items, ready to be looked up.

    Words are numbered, so windows compare as rows of numbers.  An item with
    fewer words than a window is one window of its own length."""

    def __init__(self, items: list[tuple[str, str | None]]):
        self.numbers: dict[bytes, int] = {}
        rows: dict[int, dict[tuple, set[str]]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            size = min(WINDOW, len(ids))
            for at in range(len(ids) - size + 1 if ids else 0):
                rows.setdefault(size, {}).setdefault(tuple(ids[at:at + size]), set()).add(item)
        self.by_size = {}
        for size, found in rows.items():
            keys = _hashes(np.array(list(found), np.uint64).reshape(-1, size).T, size)
            self.by_size[size] = (np.unique(keys), found)

    def hits(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a window that occurs, and the items it belongs to."""
        ids = np.fromiter(map(self.numbers.get, words, _zeros()), np.uint64, len(words))
        hit, items = np.zeros(len(words) + 1, np.int64), set()
        for size, (keys, found) in self.by_size.items():
            if len(ids) < size:
                continue
            seen = _hashes([ids[k:len(ids) - size + 1 + k] for k in range(size)], size)
            place = np.minimum(np.searchsorted(keys, seen), len(keys) - 1)
            for at in np.flatnonzero(keys[place] == seen):
                owners = found.get(tuple(ids[at:at + size].tolist()))
                if owners:
                    items |= owners
                    hit[at] += 1
                    hit[at + size] -= 1
        return np.cumsum(hit[:-1]) > 0, items


def _zeros() -> Iterator[int]:
    while True:
        yield 0


def _hashes(columns, size: int) -> np.ndarray:
    total = np.zeros(len(columns[0]), np.uint64)
    for k in range(size):
        total = (total ^ columns[k]) * MIX
        total ^= total >> np.uint64(29)
    return total


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Adds ``hit_words`` (positions of repeated words, in order), ``hit_items``
    (ids of the items they repeat, in order) and ``n_words``.

    A null text has no words; items without words are never found.  Words of an item
    without an id are hit like others, but it has no place in ``hit_items``.  Input
    columns of these names are replaced."""
    found = documents.withColumns({
        "n_words": F.lit(0).cast("long"), "hit_words": F.array().cast("array<int>"),
        "hit_items": F.array().cast("array<string>")})
    items = benchmark.where("text is not null").select(
        F.col("item_id").cast("string"), "text")
    slices = batched((tuple(row) for row in items.toLocalIterator()), SLICE_ITEMS)
    found = _scan(found, Windows(list(next(slices, ()))))
    for some in slices:
        found = _scan(found, Windows(list(some)))
    return found


def _scan(documents: DataFrame, windows: Windows) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(windows)

    def scan(texts: list[str]) -> list[tuple]:
        rows = []
        for words in map(words_of, texts):
            hit, items = shared.value.hits(words)
            rows.append((len(words), np.flatnonzero(hit).tolist(), sorted(items - {None})))
        return rows

    found = map_texts(scan, "struct<n_words:bigint,hit_words:array<int>,hit_items:array<string>>")
    add = lambda name: F.array_sort(F.array_union(name, F.col("_scan")[name]))
    return documents.withColumn("_scan", found("text")).withColumns({
        "n_words": F.col("_scan")["n_words"], "hit_words": add("hit_words"),
        "hit_items": add("hit_items")}).drop("_scan")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(documents, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
