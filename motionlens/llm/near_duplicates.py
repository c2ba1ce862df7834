"""Near-duplicate documents: MinHash bands propose, odd sketches estimate, full
shingle sets confirm.

1. Texts with the same set of shingles form one node.
2. A node's MinHash samples make band keys.  In every band bucket all nodes are
   paired with two of them, so pairs grow with the rows and not with their square.
3. The samples are also folded into a bitmap by parity.  The bits in which two
   bitmaps differ estimate their similarity; pairs clearly below the threshold go,
   the rest tie nodes to parts.  Where a bucket holds several parts, all nodes outside
   its most frequent one are compared with the whole bucket; parts tied so form groups.
4. Inside a group every link is settled on the full sets.  A group is dealt out in
   slices of bounded size; some nodes common to all slices join them, and nodes that
   these do not reach are compared with every slice.
5. Connected components of the confirmed links are the groups of copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlens.llm.components import connected_components
from motionlens.llm.shared import map_texts, mark_likely, settle, settle_last, table
from motionlens.llm.shingles import mix, shingle_sets

#: Links have a Jaccard similarity of at least 75 in 100.
SIMILARITY = (75, 100)
#: Two sets at the threshold share no band with probability (1 - 0.75^3)^32 = 3e-8.
BANDS, ROWS = 32, 3
SKETCH_BITS = 512
#: Sets at the threshold differ in about 44 bits, and in more than these with probability 1e-8.
MOST_DIFFERENT = 88
SLICE_SHINGLES = 400_000
COMMON_NODES = 16
#: Rows of buckets that are compared by their bitmaps in one go, about.
TILE_ROWS = 50_000
#: What ``fingerprints`` gives for a text.
PRINTS = "node:bigint,n_shingles:bigint,bands:array<bigint>,sketch:array<bigint>"
FACTORS = np.random.default_rng(10).integers(1, 2**63, BANDS * ROWS, np.uint64) | np.uint64(1)


def set_keys(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each set; 0 for an empty one."""
    total = np.r_[np.uint64(0), np.cumsum(mix(sets ^ FACTORS[0]))]
    sizes = np.diff(starts).astype(np.uint64)
    return np.where(sizes > 0, mix(total[starts[1:]] - total[starts[:-1]] + sizes), 0).view(np.int64)


def min_hashes(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest value of each set under each of the hash functions."""
    full = np.diff(starts) > 0
    least = np.zeros((len(FACTORS), len(full)), np.uint64)
    if full.any():
        for row, factor in zip(least, FACTORS):
            row[full] = np.minimum.reduceat(sets * factor, starts[:-1][full])
    return least


def odd_sketches(least: np.ndarray) -> np.ndarray:
    """Bitmaps as rows of longs; a bit is set if an odd number of samples fall on it."""
    numbered = mix(least + np.arange(len(least), dtype=np.uint64)[:, None])
    bit = (numbered % np.uint64(SKETCH_BITS)).astype(np.int64)
    texts = least.shape[1]
    counts = np.bincount((bit + np.arange(texts) * SKETCH_BITS).ravel(), minlength=texts * SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8).reshape(texts, -1), axis=1).view(np.int64)


def fingerprints(texts: list[str]) -> pa.Array:
    sets, starts = shingle_sets(texts)
    least = min_hashes(sets, starts)
    bands = np.zeros((BANDS, len(texts)), np.uint64)
    for k in range(ROWS):
        bands = mix(bands + least[k::ROWS] + np.arange(BANDS, dtype=np.uint64)[:, None])
    lists = [pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
             for rows in (np.ascontiguousarray(bands.T).view(np.int64), odd_sketches(least))]
    return pa.StructArray.from_arrays(
        [pa.array(set_keys(sets, starts)), pa.array(np.diff(starts)), *lists],
        ["node", "n_shingles", "bands", "sketch"])


def full_sets(texts: list[str]) -> list[tuple]:
    sets, starts = shingle_sets(texts)
    return [(int(key), sets[a:b].tobytes())
            for key, a, b in zip(set_keys(sets, starts), starts, starts[1:])]


def set_numbers(texts: list[str]) -> pa.Array:
    return pa.array(set_keys(*shingle_sets(texts)))


def confirmed_links(group: pd.DataFrame) -> pd.DataFrame:
    """Links within some rows of ``node, probe, shingles`` that connect all that are similar.

    They tie every node to the smallest that confirmed similarities lead to, so that
    joining the links of all slices takes few rounds.
    Rows that are no probes are known to be connected.  Each probe is compared with
    every row, unless it already belongs to the leading set of connected rows: theirs,
    or else the largest.  If another set takes the lead, the probes passed over get
    their turn again, so that in the end all rows not compared belong to one set."""
    nodes = group["node"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    holder = np.repeat(np.arange(len(sets)), sizes)[np.argsort(place, kind="stable")]
    count = np.bincount(place, minlength=len(values))
    first = np.cumsum(count) - count
    ends = np.cumsum(sizes)
    label = np.arange(len(sets))
    probe = group["probe"].to_numpy(bool)
    known = np.flatnonzero(~probe)
    label[known] = known[:1]
    linked = len(known) > 0
    lead = lambda: label[known[0]] if len(known) else np.bincount(label).argmax()
    waiting, passed = np.flatnonzero(probe), []
    while len(waiting):
        for one in waiting:
            if linked and label[one] == lead():
                passed.append(one)
                continue
            own = place[ends[one] - sizes[one]:ends[one]]
            lengths = count[own]
            at = np.arange(lengths.sum()) + np.repeat(first[own] - np.cumsum(lengths) + lengths, lengths)
            shared = np.bincount(holder[at], minlength=len(sets))
            union = sizes + sizes[one] - shared
            similar = SIMILARITY[1] * shared >= SIMILARITY[0] * union
            linked |= similar.sum() > 1
            label[np.isin(label, label[similar])] = label[one]
        leading = lead()
        waiting = [k for k in passed if label[k] != leading]
        passed = [k for k in passed if label[k] == leading]
    least = nodes.copy()
    np.minimum.at(least, label, nodes)
    root = least[label]
    return pd.DataFrame({"a": nodes, "b": root})[nodes != root]


def tied_parts(tile: pd.DataFrame) -> pd.DataFrame:
    """Pairs of parts ``a, b`` tied by similar bitmaps, among rows of ``key, part, probe`` and
    a bitmap's words: each bucket's probes are compared with all of its rows."""
    tile = tile.sort_values("key")
    parts, probe = tile["part"].to_numpy(), tile["probe"].to_numpy(bool)
    words = [tile[f"word_{k}"].to_numpy().view(np.uint64) for k in range(SKETCH_BITS // 64)]
    keys = tile["key"].to_numpy()
    cuts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
    found = set()
    for low, high in zip(cuts, cuts[1:]):
        probes = low + np.flatnonzero(probe[low:high])
        step = max(1, (1 << 18) // (high - low))
        for some in (probes[a:a + step] for a in range(0, len(probes), step)):
            apart = np.zeros((len(some), high - low), np.uint16)
            for word in words:
                apart += np.bitwise_count(word[some, None] ^ word[low:high])
            one, other = np.nonzero(apart <= MOST_DIFFERENT)
            a, b = parts[some[one]], parts[low + other]
            found.update(zip(np.minimum(a, b)[a != b].tolist(), np.maximum(a, b)[a != b].tolist()))
    return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")


def find_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, node, n_shingles, component_id, kept`` for each row of ``doc_id, text``.

    ``component_id`` is the smallest id that links lead to, ``kept`` marks the
    documents that bear it.  Texts that are null or hold no word are linked with
    nothing.  A row without an id is kept, has no component and links nothing.
    Rows that repeat an id are linked by their texts like any others."""
    prints = map_texts(fingerprints, f"struct<{PRINTS}>")
    return group_copies(documents, settle(documents.select(
        F.col("doc_id").cast("long"), prints("text").alias("f")).select("doc_id", "f.*"), "fingerprints"))


def group_copies(documents: DataFrame, prints: DataFrame) -> DataFrame:
    """``find_duplicates`` for documents whose ids and fingerprints (``PRINTS``) are stored."""
    named = prints.where("doc_id is not null and n_shingles > 0")
    nodes = settle(named.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch"))),
        "nodes")
    groups = settle(_groups(nodes), "groups")
    links = _links(documents, groups)
    found = settle(connected_components(links).join(nodes.select("node", "doc_id"), "node"), "linked")
    least = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = found.join(least, "component").select("node", "component_id")
    answer = nodes.select("node", "doc_id").join(linked, "node", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (prints.select("doc_id", "node", "n_shingles").join(answer, "node", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                        .otherwise(F.col("doc_id")))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .select("doc_id", "node", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _groups(nodes: DataFrame) -> DataFrame:
    """``node, doc_id, n_shingles, component``: nodes that may have links, by group."""
    keys = nodes.select("node", F.explode("bands").alias("key"))
    buckets = settle(keys.groupBy("key").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size"))
        .where("low != high"), "buckets")
    # Most keys are some node's own; they need not be moved again.
    shared = mark_likely(keys, "key", buckets.select("key"), "likely").where("likely").drop("likely")
    members = settle(shared.join(buckets, "key"), "members")
    pairs = (members
             .select("node", F.explode(F.array("low", "high")).alias("other")).where("node != other")
             .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
    for end in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col("sketch").alias(f"sketch_{end}")), end)
    apart = sum((F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k]))
                 for k in range(SKETCH_BITS // 64)), F.lit(0))
    close = pairs.where(apart <= MOST_DIFFERENT).select("a", "b")
    parts = settle(connected_components(close), "parts")
    # Up to three nodes, the two ends leave no pair out.
    ties = settle(_ties(nodes, members.where("size > 3").select("key", "node"), parts), "ties")
    joined = connected_components(ties).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    single = joined.select(F.col("component").alias("node"), "component").join(parts, "node", "left_anti")
    return (parts.union(single).join(joined, "component", "left")
            .select("node", F.coalesce("whole", "component").alias("component"))
            .join(nodes.select("node", "doc_id", "n_shingles"), "node"))


def _ties(nodes: DataFrame, keys: DataFrame, parts: DataFrame) -> DataFrame:
    """``a, b``: parts with similar nodes in one of the buckets ``node, key``.

    A node without a part is one by itself.  Two nodes of different parts are never both
    in a bucket's most frequent part, so probing the others misses no pair."""
    rows = settle(keys.join(parts.withColumnRenamed("component", "part"), "node", "left")
                  .withColumn("part", F.coalesce("part", "node")), "crowded")
    mixed = settle(rows.groupBy("key", "part").count().groupBy("key").agg(
        F.max_by("part", F.struct("count", "part")).alias("main"), F.sum("count").alias("size"),
        F.count("*").alias("n_parts")).where("n_parts > 1"), "mixed")
    tiles = (mixed.agg(F.sum("size")).first()[0] or 0) // TILE_ROWS + 1
    slices = F.ceil(F.col("size") / TILE_ROWS)
    placed = rows.join(mixed, "key").withColumn("probe", F.col("part") != F.col("main")).select(
        "key", "node", "part", F.pmod("key", F.lit(tiles)).alias("tile"), slices.alias("slices"), "probe")
    home = F.pmod("node", "slices")
    rest = placed.withColumn("slice", home).withColumn("probe", F.col("probe") & (F.col("slices") == 1))
    spread = (placed.where("probe and slices > 1")
              .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))))
    words = [F.col("sketch")[k].alias(f"word_{k}") for k in range(SKETCH_BITS // 64)]
    return (rest.unionByName(spread).join(nodes.select("node", "sketch"), "node")
            .select("key", "part", "tile", "slice", "probe", *words)
            .groupBy("tile", "slice").applyInPandas(tied_parts, "a long, b long").distinct())


def _links(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Confirmed links ``a, b`` that connect all similar nodes of each group."""
    wanted = groups.select(F.col("node").alias("wanted"), F.col("doc_id").alias("wanted_id"))
    texts = documents.select(F.col("doc_id").cast("long").alias("wanted_id"), "text")
    texts = mark_likely(texts, "wanted_id", wanted.select("wanted_id"), "likely").where("likely").drop("likely")
    sets = settle(texts.join(wanted, "wanted_id").withColumn("s", map_texts(
        full_sets, "struct<node:bigint,shingles:binary>")("text"))
                  .where("s.node = wanted").select("s.*"), "sets")
    slices = groups.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / SLICE_SHINGLES).alias("slices"))
    dealt = groups.join(slices, "component").select(
        "node", "component", "slices", F.pmod("node", "slices").alias("slice"))
    order = F.row_number().over(Window.partitionBy("component").orderBy("node"))
    common = (dealt.where("slices > 1").withColumn("order", order).where(f"order <= {COMMON_NODES}")
              .select("node", "component", "slices", "slice",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("to"))
              .where("to != slice").select("node", "component", "slices", F.col("to").alias("slice")))
    inside = settle(_compare(dealt.union(common).withColumn("probe", F.lit(True)), sets), "links")

    large = dealt.where("slices > 1")
    joined = connected_components(inside).select("node", F.col("component").alias("part"))
    parts = settle(large.join(joined, "node", "left").withColumn("part", F.coalesce("part", "node")), "large")
    main = (parts.groupBy("component", "part").count().groupBy("component")
            .agg(F.max_by("part", F.struct("count", "part")).alias("main")))
    outside = (parts.join(main, "component").where("part != main")
               .select("node", "component", "slices", F.explode(
                   F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice")))
    probes = outside.withColumn("probe", F.lit(True))
    rest = (parts.join(main, "component").where("part = main")
            .join(outside.select("component").distinct(), "component", "left_semi")
            .select("node", "component", "slices", "slice").withColumn("probe", F.lit(False)))
    return inside.union(_compare(rest.union(probes), sets))


def _compare(rows: DataFrame, sets: DataFrame) -> DataFrame:
    return (rows.join(sets, "node").groupBy("component", "slice")
            .applyInPandas(confirmed_links, "a long, b long"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates: one row of each group, columns unchanged.

    The row with the smallest id stays; of rows that share it, the one whose text
    comes first by its set's number.  Rows without an id, and texts without a word, all stay."""
    found = settle_last(
        lambda: find_duplicates(documents).where("doc_id is not null and n_shingles > 0"), "copies")
    copied = found.groupBy("component_id").count().where("count > 1")
    several = found.join(copied, "component_id", "left_semi")
    stay = several.where("kept").groupBy("component_id").agg(F.min("node").alias("_node"))
    go = (several.select("doc_id", "node", "component_id").distinct()
          .join(stay, "component_id").where("doc_id != component_id or node != _node")
          .select(F.col("doc_id").alias("_id"), F.col("node").alias("_set")))

    marked = mark_likely(documents, "doc_id", several.select("doc_id"), "_copied").withColumns({
        "_copied": F.col("_copied") & F.col("doc_id").isNotNull(), "_id": F.col("doc_id").cast("long")})
    suspects = marked.where("_copied").withColumn("_set", map_texts(set_numbers, "bigint")("text"))
    left = suspects.join(go, ["_id", "_set"], "left_anti")
    wordless = left.where("_set = 0").select(*documents.columns)
    single = left.where("_set != 0").dropDuplicates(["_id", "_set"]).select(*documents.columns)
    return marked.where("not _copied").select(*documents.columns).union(single).union(wordless)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates, and the one of each group to keep."""
    return find_duplicates(table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")
