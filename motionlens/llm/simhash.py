"""Near copies by SimHash: texts whose 64-bit fingerprints differ in two bits at most.

A fingerprint keeps, for each of its bits, what most of a text's three-word runs have in
that bit of their hash, so small edits change few bits.

Two fingerprints that differ in two bits agree in one of any three parts of their bits.
A bucket holds the fingerprints that agree in some part; one with too many of them is
split again by thirds of its other bits.  Since fingerprints are distinct, buckets end
bounded, and no close pair is lost.

Inside buckets, bits are stored by plane: one word holds the same bit of 64 fingerprints.
Comparing a fingerprint with a word of each plane counts 64 distances at once in
carry-save counters, and a word is given up when all 64 exceed the radius.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from motionlens.llm.components import connected_components
from motionlens.llm.shared import map_texts, settle, table

RADIUS = 2
WIDTH = 3
SEED = 42
BITS = 64
#: Fingerprints of one bucket that are compared with each other; larger buckets are split.
CROWDED = 1 << 14
#: Rows of whole buckets that one call compares, about.
TILE_ROWS = 50_000
#: Small buckets are compared together, up to so many rows.
BLOCK_ROWS = 512
#: Words of 64 distances that are counted at a time.
CELLS = 1 << 18
RUNS_AT_ONCE = 100_000
ALL = np.uint64(2**64 - 1)


def fingerprint(text: str) -> int:
    """The fingerprint of one text, as a signed number; 0 without words."""
    words = text.encode().lower().split()
    runs = zip(*(words[k:] for k in range(WIDTH))) if len(words) > WIDTH else [words] if words else []
    hashes = map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED))
    total, votes = 0, np.zeros(BITS, np.int64)
    while len(part := np.fromiter(islice(hashes, RUNS_AT_ONCE), np.uint64)):
        total += len(part)
        votes += np.add.reduce(_bits(part), axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones for each number, lowest bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def close_pairs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places ``a < b`` of all numbers that differ in ``RADIUS`` (2) bits at most."""
    count = len(values)
    own = _bits(values)
    words = -(-count // BITS)
    planes = np.zeros((BITS, words * BITS), np.uint8)
    planes[:, :count] = own.T
    planes = np.packbits(planes, axis=1, bitorder="little").view(np.uint64)
    flips = own.T * ALL
    found = [np.zeros((2, 0), np.int64)]
    step = max(1, CELLS // words)
    for low in range(0, count, step):
        row, word = np.divmod(np.arange(min(step, count - low) * words), words)
        row += low
        later = word >= row // BITS
        row, word = row[later], word[later]
        ones, twos, more = np.zeros((3, len(row)), np.uint64)
        for k in range(BITS):
            differ = planes[k][word] ^ flips[k][row]
            carry = ones & differ
            ones ^= differ
            more |= twos & carry
            twos ^= carry
            if k % 8 == 7:
                open_ = more | ones & twos != ALL
                row, word, ones, twos, more = (x[open_] for x in (row, word, ones, twos, more))
        cell, bit = np.nonzero(_bits(~(more | ones & twos)))
        pairs = np.stack([row[cell], word[cell] * BITS + bit])
        found.append(pairs[:, (pairs[0] < pairs[1]) & (pairs[1] < count)])
    return tuple(np.concatenate(found, axis=1))


def lowest_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` places the smallest that the links ``a, b`` lead to."""
    root = np.arange(count)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root != (nearer := root[root])).any():
            root = nearer
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def tied_fingerprints(tile: pd.DataFrame) -> pd.DataFrame:
    """Links ``a, b`` that connect all close fingerprints ``node`` of each bucket ``fixed, shared``."""
    tile = tile.sort_values(["fixed", "shared", "node"])
    nodes, keys = tile["node"].to_numpy(), tile[["fixed", "shared"]].to_numpy()
    ends = np.r_[np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(nodes)]
    links, low = [], 0
    for k, high in enumerate(ends):
        if high == len(nodes) or ends[k + 1] - low > BLOCK_ROWS:
            block = np.unique(nodes[low:high])
            root = block[lowest_reached(len(block), *close_pairs(block.view(np.uint64)))]
            links.append(pd.DataFrame({"a": block, "b": root})[block != root])
            low = high
    return pd.concat(links)


def thirds(fixed: int) -> list[int]:
    """The bits of a mask together with each third of the others, as signed numbers."""
    free = [k for k in range(BITS) if not fixed >> k & 1]
    masks = [(fixed & (1 << BITS) - 1) | sum(1 << k for k in free[part::3]) for part in range(3)]
    return [mask - (mask >> BITS - 1 << BITS) for mask in masks]


def close_links(nodes: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all close fingerprints in the column ``node``, each there once."""
    rows, masks, links = nodes.select("node", F.lit(0).cast("long").alias("fixed")), [0], []
    while True:
        keyed = rows.withColumn("shared", F.col("node").bitwiseAND(F.col("fixed")))
        sizes = keyed.groupBy("fixed", "shared").agg(F.count("*").alias("size")).where("size > 1")
        placed = settle(keyed.join(sizes, ["fixed", "shared"]), "buckets")
        crowded = F.col("size") > CROWDED
        counts = dict(placed.groupBy(crowded).count().collect())
        tile = F.pmod(F.xxhash64("fixed", "shared"), F.lit(counts.get(False, 0) // TILE_ROWS + 1))
        links.append(placed.where(~crowded).select("node", "fixed", "shared", tile.alias("tile"))
                     .groupBy("tile").applyInPandas(tied_fingerprints, "a long, b long"))
        if True not in counts:
            return reduce(DataFrame.union, links)
        finer = F.create_map(*(F.lit(x).cast(kind) for mask in masks for x, kind in (
            (mask, "long"), (thirds(mask), "array<long>"))))
        rows = placed.where(crowded).select("node", F.explode(finer[F.col("fixed")]).alias("fixed"))
        masks = [finer for mask in masks for finer in thirds(mask)]


def find_close_copies(documents: DataFrame) -> DataFrame:
    """``doc_id, node, component_id`` for each row of ``doc_id, text``.

    ``node`` is the fingerprint as a signed number, ``component_id`` the smallest id that
    links lead to.  Texts that are null or without words have the fingerprint 0, which is
    linked like any other.  A row without an id takes part; its component is null only if
    no row in it has an id.  Rows that repeat an id are rows of their own."""
    prints = map_texts(lambda texts: pa.array(map(fingerprint, texts), pa.int64()), "bigint")
    rows = settle(documents.select(F.col("doc_id").cast("long"), prints("text").alias("node")), "fingerprints")
    nodes = settle(rows.groupBy("node").agg(F.min("doc_id").alias("least")), "nodes")
    linked = connected_components(close_links(nodes)).join(nodes, "node")
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    moved = linked.join(least, "component").select("node", "component_id")
    answer = nodes.join(moved, "node", "left").select(
        "node", F.coalesce("component_id", "least").alias("component_id"))
    return rows.join(answer, "node", "left").select("doc_id", "node", "component_id")


def close_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal, and its group of near copies."""
    found = find_close_copies(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id")
