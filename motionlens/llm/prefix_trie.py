"""The trie of all conversations: one node for every distinct beginning.

Trie heads lead to containers, each with the suffixes of the conversations that begin in
one way.  A container with too many turns bursts: its next turns become nodes, and the
rest of each conversation moves into the container named by its turns so far.  Every
burst covers twice as many turns as the one before, so that a long beginning that many
conversations share takes few of them.  What fits is sorted and swept into nodes.

A turn's id is a digest of its role and text and of all turns before it; equal ids mean
equal beginnings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlens.llm.shared import bound_batches, settle

#: Turns that a container may hold; it is sorted in one worker's memory.
CONTAINER_TURNS = 20_000
#: Turns of whole containers that one call sweeps, about.
TILE_TURNS = 40_000
ROOT = b""
NO_ENDS = hashlib.sha256().hexdigest()

STEPS = "conv_id long, depth int, node binary, parent binary, chars long, heads array<binary>, last boolean"
NODES = ("node binary, parent binary, depth int, conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")


def number_turns(turns: DataFrame) -> DataFrame:
    """Each conversation as a row for its start (depth 0) and one for every turn.

    ``node`` and ``parent`` are turn ids, ``heads`` those at depths 0, 1, 3, 7, ... before
    the turn, ``last`` marks a conversation's end.  A conversation streams through one
    task, so its length does not matter."""

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = []
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if held is None or held[0] != conv:
                    rows += [] if held is None else [(*held, True)]
                    held = (conv, 0, ROOT, None, 0, [])
                if role is None:
                    continue
                _, depth, node, _, _, heads = held
                rows.append((*held, False))
                heads = heads if depth & (depth + 1) else [*heads, node]
                said = f"{len(role)} {role}{text}".encode()
                held = (conv, depth + 1, hashlib.sha256(node + said).digest()[:16], node, len(text), heads)
            yield pd.DataFrame(rows, columns=columns)
        if held:
            yield pd.DataFrame([(*held, True)], columns=columns)

    columns = [column.split()[0] for column in STEPS.split(", ")]
    bound_batches(turns.sparkSession)
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "turn", "role", "text").select(
        "conv_id", "role", "text").mapInPandas(step, STEPS)


def sweep(tile: pd.DataFrame) -> pd.DataFrame:
    """The nodes of some containers: their suffixes are sorted, and nodes open and close in passing."""
    tile = tile.sort_values(["conv_id", "depth"])
    suffixes: dict[int, list[tuple]] = {}
    for conv, *turn in zip(tile["conv_id"], tile["node"], tile["parent"], tile["depth"], tile["chars"], tile["last"]):
        suffixes.setdefault(conv, []).append(turn)
    done, path = [], []

    def close(depth: int) -> None:
        while len(path) > depth:
            node, parent, at, chars, conv, convs, children, leaves, saved, ends = path.pop()
            leaves, saved = leaves or 1, saved + (convs - 1) * chars
            digest = hashlib.sha256(",".join(map(str, sorted(ends))).encode()).hexdigest()
            done.append((node, parent, at, conv, convs, children, leaves, saved, digest))
            if path:
                above = path[-1]
                above[4] = min(above[4], conv)
                above[5:9] = above[5] + convs, above[6] + 1, above[7] + leaves, above[8] + saved

    for conv, turns in sorted(suffixes.items(), key=lambda item: [turn[0] for turn in item[1]]):
        shared = 0
        while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared][0]:
            shared += 1
        close(shared)
        path += [[node, parent, at, chars, conv, 0, 0, 0, 0, []] for node, parent, at, chars, _ in turns[shared:]]
        path[-1][4] = min(path[-1][4], conv)
        if turns[-1][4]:
            path[-1][5] += 1
            path[-1][9].append(conv)
    close(0)
    return pd.DataFrame(done, columns=[column.split()[0] for column in NODES.split(", ")])


def burst(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``steps`` in two parts: those above all containers, and those in one that fits."""
    above, fitting = [steps.where("depth = 0")], []
    rest, level = steps.where("depth > 0"), 0
    while True:
        held = rest.withColumn("container", F.col("heads")[level])
        sizes = settle(held.groupBy("container").count().where(F.col("count") > CONTAINER_TURNS), "sizes")
        fitting.append(held.join(sizes, "container", "left_anti"))
        if sizes.isEmpty():
            return reduce(DataFrame.union, above), reduce(DataFrame.union, fitting)
        full = settle(held.join(sizes, "container", "left_semi").drop("container"), "burst")
        level += 1
        reach = 2 ** level - 1
        above.append(full.where(F.col("depth") <= reach))
        rest = full.where(F.col("depth") > reach)


def ends_of(steps: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the digest of the ids of all conversations that end in a node.

    However many they are, they only stream through the digest."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, sums = None, None
        for batch in batches:
            done = []
            for node, conv in zip(batch["node"], batch["conv_id"]):
                if node != now:
                    done += [] if sums is None else [(now, sums.hexdigest())]
                    now, sums = node, hashlib.sha256(str(conv).encode())
                else:
                    sums.update(f",{conv}".encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if sums:
            yield pd.DataFrame([(now, sums.hexdigest())], columns=["node", "ends_sha256"])

    ends = steps.where("last").select("node", "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInPandas(
        digest, "node binary, ends_sha256 string")


def head_nodes(steps: DataFrame, below: DataFrame) -> DataFrame:
    """The nodes above all containers, from their ``steps`` and the topmost nodes ``below`` them.

    Every node is worked out for its smallest conversation.  What lies below a node is then
    what lies below on that conversation's own way, and all that its other members have
    where they are the smallest, so no tree is walked."""
    own = steps.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    children = own.select("parent").union(below.select("parent")).groupBy("parent").agg(
        F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    own = settle(own.join(children, "node", "left").fillna(0, ["n_children"]), "heads")
    parts = own.select("conv_id", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    parts = parts.union(below.select("conv_id", "depth", "n_leaves", "saved_tokens"))
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    way = parts.select("conv_id", "depth", F.sum("leaves").over(onward).alias("leaves"),
                       F.sum("saved").over(onward).alias("saved"))
    whole = parts.groupBy("conv_id").agg(
        F.min("depth").alias("first"), F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    others = steps.select("conv_id", "depth", "node").join(whole, "conv_id").where("depth < first").groupBy("node").agg(
        F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"))
    return (own.join(way, ["conv_id", "depth"]).join(others, "node", "left").join(ends_of(steps), "node", "left")
            .select("node", "parent", "depth", "conv_id", "n_convs", "n_children",
                    (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                    (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``conv_id, turn, role, text``.

    A node stands for the first ``depth`` turns of its members; ``conv_id`` is the smallest
    of them, ``parent_conv_id`` that of the node above (null for the root).  ``n_leaves``
    counts the childless nodes below it, itself included, ``saved_tokens`` the characters
    there that a store of shared beginnings keeps only once.  ``ends_sha256`` is the digest
    of the ids of members that end here.

    Turns go by ``turn`` (nulls first), equal ones by role and text; null roles and texts
    are empty.  ``conversations`` may name further ids in its column ``conv_id``, whose
    conversations then have no turn.  Rows without a ``conv_id`` belong to no
    conversation and are left out.  Without any conversation there is no node."""
    said = turns.select(F.col("conv_id").cast("long"), F.lit(1).alias("at"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    if conversations is not None:
        none = F.lit(None)
        said = said.union(conversations.select(
            F.col("conv_id").cast("long"), F.lit(0), none.cast("long"), none.cast("string"), none.cast("string")))
    steps = settle(number_turns(said.where("conv_id is not null")), "turns")
    above, fitting = burst(steps)
    fitting = settle(fitting, "containers")
    tile = F.pmod(F.xxhash64("container"), F.lit(fitting.count() // TILE_TURNS + 1))
    swept = settle(fitting.withColumn("tile", tile).groupBy("tile").applyInPandas(sweep, NODES), "swept")
    above = settle(above, "above")
    tops = swept.join(above.select(F.col("node").alias("parent")).distinct(), "parent", "left_semi")
    nodes = settle(head_nodes(above, tops).unionByName(swept), "nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", "ends_sha256")
