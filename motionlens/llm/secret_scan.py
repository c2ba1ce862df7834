"""Secret scanning: known credential shapes, and strings that compress badly
where a secret is expected.

The second part measures novelty.  A candidate near a word such as "key" is
compressed behind its surrounding text, with a dictionary of common code and
identifiers loaded into the compressor.  What it adds to the compressed size,
per character, is low for names and prose and high for random material.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from motionlens.llm.shared import map_texts, table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A candidate: a long unbroken string, at most this far behind a sensitive word, or
#: next to a candidate that is, like the lines of a key and the parts of a signed token.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(r"(?ai:auth|bearer|credential|key|passw|private|secret|signature|token)")
REACH = 48
ADJOINS = re.compile(r"""[\s.\\"',]{1,48}""")
#: The last line of a key may be too short for a candidate.
LAST_LINE = re.compile(r"(?:\s|\\[rn])+[A-Za-z0-9+/=]{1,15}(?=(?:\s|\\[rn])+-----END)")
NOVELTY = 0.55
#: Strings without a digit are measured behind this prose as well, so that short
#: surroundings do not make long words look new.  Words and names then reach 0.72, random
#: letters of both cases mostly exceed 0.8.  Random letters of one case measure like words
#: and are not told from them.
PROSE = """Whoever reads this page will find that most long words follow ordinary habits of
spelling; Quick Brown Foxes Jump Over Lazy Dogs, Many Big Jackdaws Love My Sphinx Of
Quartz/Pack-Your_Box With Five Dozen Liquor Jugs, internal/external measurement,
characterisation and standardised organisation."""
LETTERS_NOVELTY = 0.75
#: Words and code that candidates are measured against.
COMMON = b"""
import from return class function const static public private void string int
self this null None true false if else for while try except catch throw new
username password secret token api_key access_key client_id client_secret
authorization bearer signature certificate private_key public_key session_id
configuration environment application database connection request response
http https www example com localhost index default value name type path file
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
"""


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(COMMON, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False)


def novelty(around: str, candidate: str) -> float:
    """Compressed bytes that the candidate adds to its surroundings, per byte."""
    squeeze = _compressor().compress
    context, added = around.encode(), candidate.encode()
    return (len(squeeze(context + added)) - len(squeeze(context))) / len(added)


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind's place in KINDS, end)`` of every secret, in order.

    Positions count characters, the end is exclusive.  Strings that a known shape
    already covers are not judged by novelty."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in found)
    sensitive, last = False, 0
    for m in CANDIDATE.finditer(text):
        before = text[max(0, m.start() - REACH):m.start()]
        carried = sensitive and ADJOINS.fullmatch(text, last, m.start())
        sensitive, last = bool(carried or SENSITIVE.search(before)), m.end()
        if not sensitive or any(start < m.end() and m.start() < end for start, end in known):
            continue
        around = before + text[m.end():m.end() + REACH]
        if any(c.isdigit() for c in m[0]):
            new = novelty(around, m[0]) >= NOVELTY
        else:
            new = novelty(PROSE + around, m[0].lower() if m[0].isupper() else m[0]) >= LETTERS_NOVELTY
        if new:
            rest = LAST_LINE.match(text, m.end())
            found.append((m.start(), 3, rest.end() if rest else m.end()))
    return sorted(found)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Adds ``secrets``, an array of ``kind, start, end`` for each text in order.

    A null or empty text has none.  An input column of that name is replaced."""

    def scan(texts: list[str]) -> list[list[dict]]:
        return [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t)] for t in texts]

    return documents.withColumn(
        "secrets", map_texts(scan, "array<struct<kind:string,start:int,end:int>>")("text"))


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns, each secret in ``text`` replaced by a mark.

    Spans that overlap or touch become one mark; other texts stay as they are."""

    redact = map_texts(lambda texts: [_masked(t, mark) for t in texts], "string")
    return documents.withColumn("text", F.when(F.col("text").isNotNull(), redact("text")))


def _masked(text: str, mark: str) -> str:
    parts, done = [], 0
    spans = find_spans(text)
    for at, (start, _, end) in enumerate(spans):
        if end <= done:
            continue
        if start > done or at == 0:
            parts += [text[done:start], mark]
        done = end
    return "".join([*parts, text[done:]])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known shapes, all spans as text,
    and a digest of the known ones that shows at once whether two scans agree."""
    documents = table(spark, folder, "documents").select("doc_id", "text")

    @pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def report(found: pd.Series) -> pd.DataFrame:
        rows = []
        for spans in found:
            known = [s for s in spans if s["kind"] != "novel"]
            listed = [",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in part)
                      for part in (known, spans)]
            rows.append((*(sum(s["kind"] == k for s in known) for k in KINDS[:3]),
                         hashlib.sha256(listed[0].encode()).hexdigest(), listed[1]))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return find_secrets(documents).select("doc_id", report("secrets").alias("r")).select(
        "doc_id", "r.*")
