"""Toxicity scores from a support vector machine over a subsequence string kernel.

Two words are similar if they share subsequences of four letters.  Letters may lie
apart, at a price per letter between them, so "stuxpid" and "st.upid" stay close to
"stupid".  The kernel is reduced to landmarks: words that tell the training texts
apart best, and common ones (Nystroem's method).  A text is as toxic as its most
suspicious words, so training picks each text's worst words, fits the machine on
them, and repeats with the new machine.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.llm.shared import id_remainder, map_texts, sample, table

TRAINING_TEXTS = 6_000
LANDMARKS = 384
#: Words of a text that are looked at together; the last counts if there are so many.
WORST = 3
ROUNDS = 4
DECAY = 0.5
#: Distances of a subsequence's letters from its first: four letters, at most two left out.
PATTERNS = [(a, b, c) for a in (1, 2, 3) for b in range(a + 1, a + 4) for c in range(b + 1, 6)]
LETTERS = 32
PIECE = 24


class Model(NamedTuple):
    """A weight per subsequence, and how the worst words' scores become a probability."""

    weights: np.ndarray
    scale: np.ndarray


def words_of(text: str) -> list[str]:
    """Distinct lower-cased words; single letters in a row are read as one more word."""
    words = text.lower().split()
    spelled, run = [], []
    for word in [*words, "  "]:
        if len(word) == 1:
            run.append(word)
        elif run:
            if len(run) > 3:
                spelled.append("".join(run))
            run = []
    pieces = [w[a:a + PIECE] for w in {*words, *spelled} if len(w) > PIECE
              for a in range(0, len(w), PIECE // 2)]
    return sorted({w for w in {*words, *spelled} if len(w) <= PIECE}.union(pieces))


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, number and weight of every subsequence; each word's squares add up to 1.

    Characters that are no letters are skipped; a mark before the first letter sets
    beginnings apart."""
    codes = np.frombuffer("".join(f"\x00{w}" for w in words).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
    letter = np.where(codes == 0, 0, np.where((codes >= 97) & (codes <= 122), codes - 96, 27 + codes % 5))
    kept = (codes == 0) | ((codes >= 97) & (codes <= 122)) | (codes >= 0xAA)
    letter, owner = letter[kept].astype(np.int64), owner[kept]
    found = []
    for a, b, c in PATTERNS:
        at = np.flatnonzero(owner[c:] == owner[:-c]) if len(owner) > c else np.zeros(0, np.int64)
        number = ((letter[at] * LETTERS + letter[at + a]) * LETTERS + letter[at + b]) * LETTERS + letter[at + c]
        found.append((owner[at], number, np.full(len(at), DECAY ** (c - 3))))
    who, number, weight = map(np.concatenate, zip(*found))
    size = np.sqrt(np.bincount(who, weight**2, minlength=len(words)))
    return who, number, weight / size[who]


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    who, number, weight = subsequences(words)
    return np.bincount(who, weight * weights[number], minlength=len(words))


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    who, number, weight = subsequences(landmarks)
    distinct, place = np.unique(number, return_inverse=True)
    columns = np.zeros((len(distinct) + 1, len(landmarks)), np.float32)
    np.add.at(columns, (place, who), weight)
    row = np.full(LETTERS**4, len(distinct))
    row[distinct] = np.arange(len(distinct))
    parts = []
    for low in range(0, len(words), 500):
        some = words[low:low + 500]
        who, number, weight = subsequences(some)
        known = row[number] < len(distinct)
        counts = np.zeros((len(some), len(distinct) + 1), np.float32)
        np.add.at(counts, (who[known], row[number[known]]), weight[known])
        parts.append(counts @ columns)
    return np.vstack(parts) if parts else np.zeros((0, len(landmarks)), np.float32)


def worst_scores(texts: list[list[str]], weights: np.ndarray) -> tuple[np.ndarray, list[list[str]]]:
    """The highest word scores of each text in falling order, and those words."""
    distinct = sorted({w for words in texts for w in words})
    known: dict[str, float] = {}
    for low in range(0, len(distinct), 20_000):
        some = distinct[low:low + 20_000]
        known.update(zip(some, word_scores(some, weights).tolist()))
    top = [sorted(words, key=known.__getitem__, reverse=True)[:WORST] for words in texts]
    scores = np.array([[*(known[w] for w in words), *[0.0] * (WORST - len(words))] for words in top])
    return scores.reshape(len(texts), WORST), top


def _fit_linear(rows: np.ndarray, sign: np.ndarray, cost: np.ndarray, ridge: float) -> np.ndarray:
    """Squared-hinge support vector machine by Newton steps; the last weight is the bias."""
    rows = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float64)
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        active = sign * (rows @ weights) < 1
        part, share = rows[active], cost[active]
        new = np.linalg.solve(part.T @ (part * share[:, None]) + ridge * np.eye(rows.shape[1]),
                              part.T @ (share * sign[active]))
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def _fit_probability(scores: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on a text's worst scores."""
    rows = np.hstack([scores, np.ones((len(scores), 1))])
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (toxic - chance) - 1e-2 * weights
        curve = rows.T @ (rows * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def learn_toxicity(texts: list[str], toxic: list[int]) -> Model | None:
    """A model from labelled texts; none unless both labels occur."""
    labels = np.array(toxic, bool)
    if labels.all() or not labels.any():
        return None
    words = [words_of(t) for t in texts]
    counts = [Counter(w for ws, y in zip(words, labels) if y == kind for w in ws) for kind in (True, False)]
    share = [n / total for n, total in ((1, labels.sum()), (1, (~labels).sum()))]
    telling = sorted(counts[0], key=lambda w: (counts[1][w] * share[1] - counts[0][w] * share[0], w))
    common = [w for w, _ in sorted(counts[1].items(), key=lambda x: (-x[1], x[0]))]
    half = LANDMARKS // 2
    landmarks = list(dict.fromkeys([*telling[:half], *common[:LANDMARKS - half]]))
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(np.float64))
    good = values > 1e-4
    whiten = vectors[:, good] / np.sqrt(values[good])

    who, number, weight = subsequences(landmarks)
    side = np.array([counts[0][w] * share[0] - counts[1][w] * share[1] for w in landmarks])
    weights = np.bincount(number, weight * side[who], minlength=LETTERS**4)
    for _ in range(ROUNDS):
        _, top = worst_scores(words, weights)
        rows = [(w, y, 1 / (at + 1)) for ws, y in zip(top, labels) for at, w in enumerate(ws)
                if not y or at == 0 or counts[0][w] * share[0] > 3 * counts[1][w] * share[1]]
        sign = np.array([1 if y else -1 for _, y, _ in rows])
        cost = np.array([c for *_, c in rows]) * np.where(sign > 0, (sign < 0).sum() / (sign > 0).sum(), 1)
        features = _kernel([w for w, *_ in rows], landmarks) @ whiten
        linear = _fit_linear(features, sign, cost, 1.0)
        weights = np.bincount(number, weight * (whiten @ linear[:-1])[who], minlength=LETTERS**4)
    scores, _ = worst_scores(words, weights)
    return Model(weights.astype(np.float32), _fit_probability(scores, labels))


def score_toxicity(documents: DataFrame, model: Model | None) -> DataFrame:
    """Adds ``score``, the probability that a text is toxic, from all its words.

    Null and empty texts score like a text without suspicious words; without a
    model every score is 0.  An input column of that name is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(texts: list[str]) -> list[float]:
        if shared.value is None:
            return [0.0] * len(texts)
        weights, scale = shared.value
        scores, _ = worst_scores([words_of(t) for t in texts], weights)
        return (1 / (1 + np.exp(-np.clip(scores @ scale[:-1] + scale[-1], -30, 30)))).tolist()

    return documents.withColumn("score", map_texts(judge, "double")("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones.

    Documents held out from learning are marked, so accuracy can be measured on them."""
    documents = table(spark, folder, "documents").select("doc_id", "text").withColumn(
        "held_out", F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False)))
    labels = table(spark, folder, "labels").where("toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    teachers = sample(labels.where(id_remainder("doc_id", 5) != 0), TRAINING_TEXTS, "doc_id")
    rows = (documents.where("not held_out and text is not null").join(teachers, "doc_id")
            .dropDuplicates(["doc_id"]).orderBy("doc_id").select("text", "toxic").collect())
    model = learn_toxicity([r["text"] for r in rows], [r["toxic"] for r in rows])
    return score_toxicity(documents, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
