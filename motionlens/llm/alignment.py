"""Two tokenizers' ids of the same texts, aligned by the bytes that their tokens cover.

Tokens of both sides that end at the same byte close a group.  Most groups hold one token
a side, and then the two lists of token ends agree as long as they are shifted against
each other in one way.  So runs are compared as wholes, twice as long each time they
agree; where they differ, the irregular group is worked out token by token, and the
shift behind it is the next one to try.

Over all texts it is then counted how often two ids cover a byte in common.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from motionlens.llm.packing import PATTERN
from motionlens.llm.shared import map_texts, settle, table

#: A space between two characters that are not white space; no token reaches across it.
GAP = re.compile(r"(?<=\S) (?=\S)")
KEPT_PARTS = 200_000
#: Id pairs whose counts every worker holds (16 bytes each); rarer ones are joined.
SHARED_PAIRS = 1 << 20
A_SHIFT = 32
#: Tokens that are compared first behind an irregular group.
FIRST_PROBE = 8


def aligned_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side precede each common end, from the tokens' ends in bytes.

    Both arrays rise, hold 64-bit integers and have the same last value."""
    raw_a, raw_b = a.tobytes(), b.tobytes()
    next_a, next_b = memoryview(raw_a).cast("q"), memoryview(raw_b).cast("q")
    inside_a, inside_b = [], []
    i, j, count = 0, 0, len(a)
    while i < count:
        width = FIRST_PROBE
        while width and i < count:
            if raw_a[8 * i:8 * (i + width)] == raw_b[8 * j:8 * (j + width)]:
                i, j, width = i + width, j + width, 2 * width
            else:
                width //= 2
        if i < count:
            end_a, end_b = next_a[i], next_b[j]
            while end_a != end_b:
                if end_a < end_b:
                    inside_a.append(i)
                    i += 1
                    end_a = next_a[i]
                else:
                    inside_b.append(j)
                    j += 1
                    end_b = next_b[j]
            i, j = i + 1, j + 1
    return tuple(np.delete(np.arange(1, len(ends) + 1), inside) for ends, inside in ((a, inside_a), (b, inside_b)))


@dataclass
class Aligned:
    """The tokens of some texts in a row: ids, numbers of tokens before each common end,
    and how many tokens each text has."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    cuts_a: np.ndarray
    cuts_b: np.ndarray
    sizes_a: np.ndarray
    sizes_b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray


class TokenizerPair(dict):
    """Encodes texts with a byte-level vocabulary (A) and a piece vocabulary (B).

    Both split text at spaces, so ids are kept for each distinct part between them, up to
    ``KEPT_PARTS``; later parts are encoded each time."""

    def __init__(self, definition: str, model: bytes):
        super().__init__()
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        # How byte-level vocabularies write bytes: printable ones as themselves, the others
        # as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        letters = {chr(c): c for c in printable} | {chr(256 + k): c for k, c in enumerate(others)}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, number in self.a.get_vocab(with_added_tokens=False).items():
            self.bytes_a[number] = bytes(letters[c] for c in token)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
                        for k, piece in enumerate(pieces)]
        self.lengths_a, self.lengths_b = (np.array([*map(len, table)]) for table in (self.bytes_a, self.bytes_b))
        self.encode_a = self._quick_encoder(definition)
        self.by_parts = not any(re.search("[^▁]▁", piece) for piece in pieces)
        names = [str(k) for k in range(max(len(self.bytes_a), len(pieces)))]
        #: An id's text and the mark behind it: inside either side of a group, or at its end.
        self.written = [name + mark for mark in ",|,;" for name in names]

    def _quick_encoder(self, definition: str) -> Callable[[str], list[int]]:
        """The byte-level vocabulary's encoder, through its ranks if its ids are ranks: bytes
        first, then each merge in turn."""
        model = json.loads(definition)["model"]
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        if all(model["vocab"][token] == 256 + k for k, token in enumerate(merged)):
            ranks = {token: k for k, token in enumerate(self.bytes_a) if token}
            quick = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
            return quick.encode_ordinary
        return lambda text: self.a.encode(text, add_special_tokens=False).ids

    def _encode(self, parts: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """Both sides' ids of each part; None if either does not give back its text."""
        for part, b in zip(parts, self.b.encode(parts, num_threads=1)):
            a, whole = self.encode_a(f" {part}"), f" {part}".encode()
            same = b"".join(self.bytes_a[k] for k in a) == whole == b"".join(self.bytes_b[k] for k in b)
            yield (np.array(a, "<u4").tobytes(), np.array(b, "<u4").tobytes()) if same else None

    def align(self, texts: list[str]) -> Aligned:
        """All tokens of the texts, each with a space before it; none for a text that is
        empty or that either vocabulary does not give back as it was."""
        split = [(GAP.split(text) if self.by_parts else [text]) if text else [] for text in texts]
        new = list({part for parts in split for part in parts if part not in self})
        self.update(zip(new, self._encode(new)))
        ids, sizes = ([], []), []
        for parts in split:
            found = [self[part] for part in parts]
            sides = [*zip(*found)] if found and None not in found else [(), ()]
            sizes.append([0, 0])
            for k, side in enumerate(sides):
                ids[k].append(b"".join(side))
                sizes[-1][k] = len(ids[k][-1]) // 4
        if len(self) > KEPT_PARTS:
            for part in new:
                del self[part]
        ids_a, ids_b = (np.frombuffer(b"".join(held), "<u4").astype(np.int64) for held in ids)
        ends_a, ends_b = np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b])
        return Aligned(ids_a, ids_b, *aligned_ends(ends_a, ends_b), *np.array(sizes, np.int64).T, ends_a, ends_b)

    def write_groups(self, found: Aligned) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        base = len(self.written) // 4
        codes = np.empty(len(found.ids_a) + len(found.ids_b), np.int64)
        for side, (ids, cuts, others) in enumerate((
                (found.ids_a, found.cuts_a, np.r_[0, found.cuts_b]), (found.ids_b, found.cuts_b, found.cuts_a))):
            closing = np.zeros(len(ids), np.int64)
            closing[cuts - 1] = 1
            group = np.cumsum(closing) - closing
            codes[np.arange(len(ids)) + others[group]] = ids + base * (2 * side + closing)
        marked = [*map(self.written.__getitem__, codes.tolist())]
        ends = np.r_[0, np.cumsum(found.sizes_a + found.sizes_b)].tolist()
        return ["".join(marked[low:high])[:-1] for low, high in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def tokenizer_pair(definition: str, model: bytes) -> TokenizerPair:
    """This process's tokenizers, made on first use."""
    return TokenizerPair(definition, model)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), values)


def align_tokens(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """The documents with ``a_ids, b_ids`` and their groups: ``a_cuts, b_cuts`` hold how
    many tokens of either side precede each common end.

    ``definition`` is the JSON text of a byte-level tokenizer, ``model`` a piece model."""

    def align(texts: list[str]) -> pa.Array:
        found = tokenizer_pair(definition, model).align(texts)
        ends_a, ends_b = np.cumsum(found.sizes_a), np.cumsum(found.sizes_b)
        last = np.searchsorted(found.cuts_a, ends_a, "right")
        groups = np.diff(np.r_[0, last])
        return pa.StructArray.from_arrays([
            _lists(found.ids_a, ends_a), _lists(found.ids_b, ends_b),
            _lists(found.cuts_a - np.repeat(ends_a - found.sizes_a, groups), last),
            _lists(found.cuts_b - np.repeat(ends_b - found.sizes_b, groups), last)],
            ["a_ids", "b_ids", "a_cuts", "b_cuts"])

    kind = "struct<a_ids:array<bigint>,b_ids:array<bigint>,a_cuts:array<bigint>,b_cuts:array<bigint>>"
    kept = [c for c in documents.columns if c not in ("a_ids", "b_ids", "a_cuts", "b_cuts")]
    return documents.withColumn("_found", map_texts(align, kind)("text")).select(*kept, "_found.*")


def link_counts(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of each row.

    A link is a token of A and one of B that share bytes; its count says how many links
    of all documents join the same two ids.  ``n_best`` counts the links whose count is the
    highest of their B id.  Texts without tokens have zeros and an empty digest.  Rows
    whose ids are null or repeated are rows of their own."""

    def link(texts: list[str]) -> pa.Array:
        pair = tokenizer_pair(definition, model)
        found = pair.align(texts)
        shared = np.union1d(found.ends_a, found.ends_b)
        links = (found.ids_a[np.searchsorted(found.ends_a, shared)] << A_SHIFT) | found.ids_b[
            np.searchsorted(found.ends_b, shared)]
        last = np.cumsum(found.sizes_a)
        groups = np.diff(np.r_[0, np.searchsorted(found.cuts_a, last, "right")])
        n_links = found.sizes_a + found.sizes_b - groups
        digests = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in pair.write_groups(found)]
        return pa.StructArray.from_arrays(
            [pa.array(found.sizes_a), pa.array(found.sizes_b), pa.array(groups), pa.array(n_links), pa.array(digests),
             _lists(links, np.cumsum(n_links))], ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    kind = ("struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string,"
            "links:array<bigint>>")
    rows = settle(documents.select(F.col("doc_id").cast("long"), map_texts(link, kind)("text").alias("f"))
                  .select(F.monotonically_increasing_id().alias("row"), "doc_id", "f.*"), "alignment")
    counts = settle(rows.select(F.explode("links").alias("pair")).groupBy("pair").count(), "pairs")
    best = counts.groupBy(F.col("pair").bitwiseAND(F.lit((1 << A_SHIFT) - 1)).alias("b")).agg(
        F.max("count").alias("best"))
    return _add_up(rows, counts, best)


def _add_up(rows: DataFrame, counts: DataFrame, best: DataFrame) -> DataFrame:
    """``rows`` with the sums over their links.

    The counts of frequent pairs go to every worker.  Links of rarer pairs, if there are
    any, are joined with theirs and added by row."""
    spread = counts.groupBy("count").agg(F.count("*").alias("pairs")).orderBy(F.desc("count")).toPandas()
    fits = spread["pairs"].cumsum() <= SHARED_PAIRS
    least = int(spread["count"][fits].min()) if fits.any() else (1 << 62)
    marked = counts.withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << A_SHIFT) - 1))).join(best, "b").select(
        "pair", "count", (F.col("count") == F.col("best")).cast("long").alias("is_best"))
    held = marked.where(F.col("count") >= least).toPandas().sort_values("pair")
    known = rows.sparkSession.sparkContext.broadcast(
        tuple(np.r_[held[c].to_numpy(np.int64), end] for c, end in (("pair", 1 << 62), ("count", 0), ("is_best", 0))))

    def look(links: pa.Array) -> pa.Array:
        pairs, number, top = known.value
        flat = links.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(links.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        at = np.searchsorted(pairs, flat)
        there = pairs[at] == flat
        sums = [np.diff(np.r_[0, np.r_[0, np.cumsum(np.where(there, value[at], 0))][ends]]) for value in (top, number)]
        missing = np.r_[0, np.cumsum(~there)][ends]
        return pa.StructArray.from_arrays([*map(pa.array, sums), _lists(flat[~there], missing)],
                                          ["n_best", "count_sum", "rest"])

    look.__annotations__ = {"links": pa.Array, "return": pa.Array}
    kind = "struct<n_best:bigint,count_sum:bigint,rest:array<bigint>>"
    done = rows.withColumn("s", arrow_udf(look, kind)("links").alias("s")).drop("links").select("*", "s.*").drop("s")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if fits.all():
        return done.select(columns)
    done = settle(done, "linked")
    rest = (done.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("n"))
            .join(marked.where(F.col("count") < least), "pair").groupBy("row").agg(
                F.sum(F.col("n") * F.col("is_best")).alias("more_best"), F.sum(F.col("n") * F.col("count")).alias("more")))
    return done.join(rest, "row", "left").fillna(0, ["more_best", "more"]).withColumns({
        "n_best": F.col("n_best") + F.col("more_best"), "count_sum": F.col("count_sum") + F.col("more")}).select(columns)


def aligned_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """All documents of a folder under ``byte_bpe_50k.json`` (A) and ``piece_bpe_32k.model``
    (B) in the folder ``vocabularies``, by default the one that TOKENIZER_DIR names."""
    held = vocabularies or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(held, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(held, "piece_bpe_32k.model"), "rb") as b:
        return link_counts(table(spark, folder, "documents"), a.read(), b.read())
