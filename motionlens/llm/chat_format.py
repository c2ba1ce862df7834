"""Conversations as training text: checked turn order, marked turns, and a flag
on every piece that says whether a model should learn to produce it.

A template names the strings before and after each role's text.  Such control
strings inside a text get a backslash behind their first character, one more if
they have some already; reading takes it away again, so any text survives.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Template:
    """How turns are written, which roles are learned, and who may follow whom."""

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    #: For any other role; its name stands between the first two.
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})

    def controls(self) -> list[str]:
        return sorted({c for pair in self.marks.values() for c in pair} | {*self.other},
                      key=len, reverse=True)

    def pieces(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn's pieces of text with their loss flags."""
        before, after = self.marks.get(role, (None, self.other[2]))
        if before is None:
            before = self.other[0] + self.escape(role) + self.other[1]
        return [(before, False), (self.escape(text), role in self.learned), (after, False)]

    def escape(self, text: str) -> str:
        return self._pattern().sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return self._pattern().sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)

    def _pattern(self) -> re.Pattern:
        return re.compile("|".join(
            re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in self.controls()))

    def read(self, pieces: Iterator[tuple[str, bool]]) -> Iterator[tuple[str, str, bool]]:
        """``role, text, learned`` of each turn, from its pieces alone."""
        roles = {before: role for role, (before, _) in self.marks.items()}
        for before, _ in pieces:
            text, learned = next(pieces)
            next(pieces)
            role = roles.get(before)
            if role is None:
                role = self.unescape(before[len(self.other[0]):-len(self.other[1])])
            yield role, self.unescape(text), learned


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id, turn, piece, text, loss, valid``: every conversation's pieces in order.

    Turns go by ``turn`` (nulls first), equal ones by role and text.  Null texts and
    roles are empty.  ``valid`` turns false at the first role that may not follow
    the one before; the turns are formatted all the same.  A conversation lies in
    one partition and streams through it, so its length does not matter."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, role, valid = None, START, True
        for batch in batches:
            rows = []
            for conv, turn, speaker, text, at in zip(
                    batch["conv_id"], batch["turn"], batch["role"], batch["text"], batch["first"]):
                if at != now:
                    now, role, valid = at, START, True
                speaker = speaker or ""
                valid = valid and speaker in template.follows.get(role, ())
                role = speaker
                rows += [(conv, turn, k, piece, loss, valid)
                         for k, (piece, loss) in enumerate(template.pieces(speaker, text or ""))]
            yield pd.DataFrame(rows, columns=["conv_id", "turn", "piece", "text", "loss", "valid"]
                               ).astype({"conv_id": "Int64", "turn": "Int64"})

    ordered = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text",
                            F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("first"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInPandas(
        write, "conv_id long, turn long, piece int, text string, loss boolean, valid boolean")


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation, read back from its formatted pieces: turns, digests
    of all turns and of the text under the loss flag, sizes, and whether the turn
    order is valid."""
    columns = {"conv_id": "long", "n_turns": "long", "turns_sha256": "string", "loss_chars": "long",
               "loss_sha256": "string", "formatted_chars": "long", "valid": "boolean"}

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, held, sums = None, [], None
        for batch in batches:
            done = []
            for conv, text, loss, valid in zip(
                    batch["conv_id"], batch["text"], batch["loss"], batch["valid"]):
                conv = None if pd.isna(conv) else int(conv)
                if sums is None or conv != now:
                    done += [_summary(now, sums)] if sums else []
                    now, sums = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                held.append((text, loss))
                sums[4] += len(text)
                sums[5] = bool(valid)
                if len(held) == 3:
                    for role, said, learned in template.read(iter(held)):
                        sums[0] += 1
                        sums[1].update(f"{role}\n{said}\n".encode())
                        if learned:
                            sums[2] += len(said)
                            sums[3].update(said.encode())
                    held = []
            yield pd.DataFrame(done, columns=list(columns)).astype({"conv_id": "Int64"})
        if sums:
            yield pd.DataFrame([_summary(now, sums)], columns=list(columns)).astype({"conv_id": "Int64"})

    return format_conversations(turns, template).mapInPandas(
        digest, ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def _summary(conv: int | None, sums: list) -> tuple:
    turns, all_text, loss_chars, loss_text, chars, valid = sums
    return conv, turns, all_text.hexdigest(), loss_chars, loss_text.hexdigest(), chars, valid
