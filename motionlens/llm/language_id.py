"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row
are bound into one vector by shifting each letter's vector by its place and
multiplying them; a text is the sum of its bound vectors, a language the sum of
its texts.  A text belongs to the language whose vector is closest in angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.llm.shared import bound_batches, id_remainder, map_texts, sample, table, text_slices

DIMENSIONS = 1024
TRAINING_TEXTS = 8_000
UNKNOWN = "und"
BLOCK = 1 << 12
GAP = ord(" ")


@lru_cache(maxsize=1 << 14)
def _letter(code: int) -> np.ndarray:
    """A letter's vector; the gap between words counts as a letter."""
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


@lru_cache(maxsize=1 << 17)
def _is_letter(code: int) -> bool:
    return chr(code).isalpha()


def text_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One row per text, and how many letters each has.

    Texts are lower-cased; whatever is no letter is a gap, and gaps in a row
    count once.  Kinds of n-gram are taken a block at a time, so memory does not
    follow the size of the alphabet."""
    spaced = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(spaced).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in spaced])
    distinct, place = np.unique(codes, return_inverse=True)
    is_letter = np.array([_is_letter(int(c)) for c in distinct], bool)[place]
    letters = np.bincount(owner[is_letter], minlength=len(texts))
    keep = is_letter | np.r_[True, is_letter[:-1]]
    place, owner = np.where(is_letter, place + 1, 0)[keep], owner[keep]
    base = len(distinct) + 1
    grams = (place[:-2] * base + place[1:-1]) * base + place[2:]
    inside = (owner[:-2] == owner[2:]) & (place[1:-1] > 0)
    kinds, kind = np.unique(grams[inside], return_inverse=True)
    owner = owner[:-2][inside]
    known = np.stack([_letter(GAP), *(_letter(int(c)) for c in distinct)])
    shifted = np.roll(known, 2, 1), np.roll(known, 1, 1), known
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    for low in range(0, len(kinds), BLOCK):
        some = kinds[low:low + BLOCK]
        bound = shifted[0][some // base**2] * shifted[1][some // base % base] * shifted[2][some % base]
        here = (kind >= low) & (kind < low + BLOCK)
        counts = np.bincount(owner[here] * len(some) + kind[here] - low,
                             minlength=len(texts) * len(some)).reshape(len(texts), -1)
        vectors += counts.astype(np.float32) @ bound.astype(np.float32)
    return vectors, letters


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector per language from the columns ``text`` and ``lang``.

    Rows without a text or language teach nothing.  Sums are formed in the tasks
    and added up by Spark; only one vector per language reaches the driver."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = iter(batch["lang"])
            for texts in text_slices(batch["text"]):
                for vector in _unit(text_vectors(texts)[0]):
                    lang = next(langs)
                    total[lang] = total.get(lang, 0) + vector.astype(np.float64)
        for lang, vector in total.items():
            yield pd.DataFrame({"lang": lang, "at": range(DIMENSIONS), "value": vector})

    bound_batches(labelled.sparkSession)
    parts = (labelled.where("text is not null and lang is not null").select("text", "lang")
             .mapInPandas(sums, "lang string, at int, value double"))
    rows = parts.groupBy("lang", "at").agg(F.sum("value").alias("value")).toPandas()
    return {lang: _unit(part.sort_values("at")["value"].to_numpy())
            for lang, part in rows.groupby("lang")}


def identify_language(documents: DataFrame, languages: dict[str, np.ndarray]) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (cosine, 0 to 1) and ``has_letters``.

    A null text, one without a letter, or any text when no language was learned
    is ``und`` with score 0.  Equal cosines go to the first name in order.
    Columns of these names in the input are replaced."""
    names = sorted(languages)
    against = np.array([languages[n] for n in names], np.float32).reshape(-1, DIMENSIONS).T

    def judge(texts: list[str]) -> list[tuple]:
        vectors, letters = text_vectors(texts)
        near = _unit(vectors) @ against
        found = []
        for row, count in zip(near, letters):
            best = int(row.argmax()) if count and names else None
            known = best is not None
            found.append((names[best] if known else UNKNOWN,
                          float(np.clip(row[best], 0, 1)) if known else 0.0, bool(count)))
        return found

    told = map_texts(judge, "struct<lang_pred:string,score:double,has_letters:boolean>")
    judged = documents.withColumn("_judged", told("text"))
    return judged.withColumns(
        {c: F.col("_judged")[c] for c in ("lang_pred", "score", "has_letters")}).drop("_judged")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Documents held out from learning are marked, so accuracy can be measured on them."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    documents = documents.withColumn(
        "held_out", F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False)))
    teachers = documents.where("not held_out and text is not null and lang is not null")
    languages = learn_languages(sample(teachers, TRAINING_TEXTS, "doc_id", "text"))
    return identify_language(documents, languages).select(
        "doc_id", "held_out", "lang_pred", "score")
