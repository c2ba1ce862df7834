"""Best-fit packing of documents into training sequences of one length.

A pack holds no two documents of one source and no two of one group of near copies.  Open packs
stand in order of the room they have left, each with two bitmaps: the sources and
the groups of copies inside.  A document goes into the pack with the least
sufficient room; if that conflicts, the next larger one is tried, and so on, until
one is compatible or a new pack is opened.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.llm.near_duplicates import PRINTS, fingerprints, group_copies
from motionlens.llm.shared import map_texts, settle, settle_last, table
from motionlens.llm.tokens import counter

CAPACITY = 2048
GROUP_PIECES = 2048
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def measure(documents: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """``doc_id, source, n_tokens, cluster`` of each row of ``doc_id, source, text``.

    ``n_tokens`` includes one token for the end of the text.  ``cluster`` is the text's
    group of near copies; it is null for a text without words."""

    def look(texts: list[str]) -> pa.Array:
        count = counter(ranks, pattern).count
        sizes = pa.array([count(text) + 1 for text in texts], pa.int64())
        prints = fingerprints(texts)
        return pa.StructArray.from_arrays(
            [sizes, *(prints.field(k) for k in range(prints.type.num_fields))],
            ["n_tokens", *(field.name for field in prints.type)])

    # A row without an id takes part in the search under a number made from its text.
    number = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    looked = map_texts(look, f"struct<n_tokens:bigint,{PRINTS}>")
    rows = settle(documents.select("doc_id", "source", number.alias("number"), looked("text").alias("f"))
                  .select("doc_id", "source", "number", "f.*"), "measured")
    prints = rows.select(F.col("number").alias("doc_id"), "node", "n_shingles", "bands", "sketch")
    groups = (group_copies(documents.select(number.alias("doc_id"), "text"), prints).where("n_shingles > 0")
              .groupBy("node").agg(F.min("component_id").alias("cluster")))
    return rows.select("doc_id", "source", "n_tokens", "node").join(groups, "node", "left").drop("node")


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """Pack and offset for each piece; pieces come in falling order of size.

    Null sources and clusters conflict with nothing."""
    bits: dict[tuple, int] = {}
    open_packs: list[tuple[int, int]] = []
    inside: list[tuple[int, int]] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters):
        own = [0 if value is None else 1 << bits.setdefault((kind, value), len(bits))
               for kind, value in (("source", source), ("cluster", cluster))]
        at = bisect_left(open_packs, (size, -1))
        while at < len(open_packs):
            held = inside[open_packs[at][1]]
            if not (held[0] & own[0] or held[1] & own[1]):
                break
            at += 1
        if at < len(open_packs):
            room, pack = open_packs.pop(at)
        else:
            room, pack = capacity, len(inside)
            inside.append((0, 0))
        inside[pack] = (inside[pack][0] | own[0], inside[pack][1] | own[1])
        placed.append((pack, capacity - room))
        if room > size:
            insort(open_packs, (room - size, pack))
    return placed


def pack_documents(measured: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pack_id, pack_offset, doc_id, piece, first_token, n_tokens`` for all pieces.

    A document longer than a pack is cut into pieces; all but its last fill a pack
    each.  Rows are dealt to groups of bounded size, which are packed apart, so every
    group may leave its last packs partly empty.  Each row is packed, also those that
    repeat or have null columns."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n_tokens", "row"], ascending=[False, True])
        none = lambda column: [None if pd.isna(v) else v for v in group[column]]
        placed = best_fit(group["n_tokens"].tolist(), none("source"), none("cluster"), capacity)
        packs, offsets = zip(*placed)
        return pd.DataFrame({
            "pack_id": (int(group["group"].iloc[0]) << 32) + np.array(packs, np.int64),
            "pack_offset": offsets, "doc_id": group["doc_id"].to_numpy(), "piece": group["piece"].to_numpy(),
            "first_token": group["first_token"].to_numpy(), "n_tokens": group["n_tokens"].to_numpy()})

    last = F.floor((F.col("n_tokens") - 1) / capacity)
    pieces = measured.withColumn("row", F.monotonically_increasing_id()).select(
        F.col("doc_id").cast("string"), "source", "cluster", "row", F.col("n_tokens").alias("all_tokens"),
        F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
    pieces = pieces.withColumn("first_token", F.col("piece") * capacity).withColumn(
        "n_tokens", F.least(F.lit(capacity), F.col("all_tokens") - F.col("first_token")).cast("long"))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    return (pieces.withColumn("group", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
            .groupBy("group").applyInPandas(
                pack, "pack_id long, pack_offset long, doc_id string, piece long, first_token long, n_tokens long")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder, packed."""
    return pack_table(table(spark, folder, "documents"))


def pack_tokens(documents: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """The packs with their content: the columns of ``pack_documents`` and ``tokens``, the
    token ids of each piece.

    An id is a token's rank in the vocabulary; the first number after all ranks ends a
    text.  Every piece comes from its own row, also where ids are null or repeated.
    Ids that fit two bytes are moved to their packs as such, from -2^15 on, in half the space."""
    ranks = read_ranks(ranks_file)
    short = counter(ranks, PATTERN).library.n_vocab < 1 << 16
    least, kind = (-(1 << 15), "smallint") if short else (0, "int")

    def encode(texts: list[str]) -> pa.Array:
        library = counter(ranks, PATTERN).library
        whole = [np.array([*library.encode_ordinary(text), library.n_vocab]) + least for text in texts]
        pieces = [ids[a:a + CAPACITY] for ids in whole for a in range(0, len(ids), CAPACITY)]
        ids = pa.array(np.concatenate(whole).astype(np.int16 if short else np.int32))
        cut = lambda sizes, values: pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values)
        return cut([-(-len(ids) // CAPACITY) for ids in whole], cut([len(piece) for piece in pieces], ids))

    rows = settle(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text"), "rows")
    packed = settle_last(
        lambda: pack_table(rows.select(F.col("row").alias("doc_id"), "source", "text"), ranks_file), "packed")
    pieces = rows.select("row", "doc_id", F.posexplode(map_texts(encode, f"array<array<{kind}>>")("text"))
                         .alias("piece", "tokens"))
    tokens = F.transform("tokens", lambda t: t.cast("int") - F.lit(least)) if short else F.col("tokens")
    return (packed.withColumnRenamed("doc_id", "row")
            .join(pieces.withColumn("piece", F.col("piece").cast("long")), ["row", "piece"])
            .select("pack_id", "pack_offset", "doc_id", "piece", "first_token", "n_tokens", tokens.alias("tokens")))


def read_ranks(ranks_file: str | None) -> bytes:
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


def pack_table(documents: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Measures and packs documents; ``ranks_file`` is a vocabulary's rank file, by
    default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return pack_documents(settle(measure(documents, read_ranks(ranks_file)), "measured"))
