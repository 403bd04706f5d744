"""Toxic documents and the sentences that make them so, learned from document labels.

Only documents carry labels, so sentences are instances in labelled bags: each
sentence gets a logistic score from its words, and a document is toxic unless
every sentence is harmless (noisy-or). Training on the document's probability
teaches the sentence scores, which then point at the offending sentences.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .sampling import fold, sample_per_label
from .storage import table

DOCUMENTS_PER_LABEL = 2_500
FEWEST_DOCUMENTS = 3
STEM_BYTES = range(4, 13)
#: Standard deviations by which a feature must be more frequent in toxic documents.
CLEARLY = 3.5
STEPS, RATE, SPARSITY = 250, 0.1, 2e-4
TOXIC = 0.7
#: A sentence is named as offending when its own score reaches this.
OFFENDING = 0.5
REMEMBERED_WORDS = 500_000
FOLDS, HELD_OUT = 3, 1

ENDS = b".!?\n\r"
SPLIT = bytes(10 if i in ENDS else i if i >= 128 or chr(i).isalnum() or i == 39 else 32 for i in range(256))


def sentences(text: str | None) -> list[set[bytes]]:
    """The distinct lower-case words of each sentence, also of empty ones."""
    return [set(part.split()) for part in (text or "").lower().encode().translate(SPLIT).split(b"\n")]


def features(word: bytes) -> list[bytes]:
    """A word as a whole and its beginnings, so that inflected forms count that training never met."""
    return [word + b"$", *[word[:n] for n in STEM_BYTES if n <= len(word)]]


def telling(bags: list[list[set[bytes]]], toxic: list[int]) -> list[bytes]:
    """The features that toxic documents hold clearly more often than others."""
    by_label = Counter(), Counter()
    for bag, label in zip(bags, toxic):
        by_label[label].update({f for w in set().union(*bag) for f in features(w)})
    n, m = sum(toxic), len(toxic) - sum(toxic)
    found = []
    for name, hits in by_label[1].items():
        share = (hits + by_label[0][name]) / (n + m)
        spread = math.sqrt(share * (1 - share) * (1 / n + 1 / m))
        if hits >= FEWEST_DOCUMENTS and hits / n - by_label[0][name] / m > CLEARLY * spread:
            found.append(name)
    return sorted(found)


def fit(texts: list[str], toxic: list[int]) -> tuple[float, dict[bytes, float]]:
    """Learn the bias and the feature weights of the sentence score from document labels."""
    if not texts or min(toxic) == max(toxic):
        return (2.0 if texts and toxic[0] else -9.0), {}
    bags = [sentences(text) for text in texts]
    names = telling(bags, toxic)
    place = {word: i for i, word in enumerate(names)}
    owner = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    hits = [[place[f] for w in s for f in features(w) if f in place] for bag in bags for s in bag]
    row = np.repeat(np.arange(len(hits)), [len(h) for h in hits])
    word = np.fromiter((w for h in hits for w in h), np.int64, len(row))
    label = np.asarray(toxic, float)

    values = np.zeros(len(names) + 1)
    values[-1] = -5.0
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        z = values[-1] + np.bincount(row, values[word], len(hits))
        total = np.bincount(owner, np.logaddexp(0, z), len(bags)) + 1e-9
        pull = ((1 - label) - label / np.expm1(total)) / len(bags)
        slope = pull[owner] / (1 + np.exp(-z))
        grad = np.append(np.bincount(word, slope[row], len(names)), slope.sum())
        mean += 0.1 * (grad - mean)
        spread += 0.01 * (grad**2 - spread)
        scale = RATE / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        values -= scale * mean / (1 - 0.9**step)
        values[:-1] = np.sign(values[:-1]) * np.maximum(0, np.abs(values[:-1]) - scale[:-1] * SPARSITY)
    return float(values[-1]), {w: float(v) for w, v in zip(names, values) if abs(v) > 0.05}


class WordScores(dict):
    """The summed weights of each word's features, worked out when a word is first met."""

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = score = sum(self.weights.get(f, 0.0) for f in features(word))
        return score


def score_text(text: str | None, bias: float, scores: WordScores) -> tuple[float, list[dict]]:
    """The score of a document, and place and score of its offending sentences."""
    total, worst = 0.0, []
    for place, words in enumerate(sentences(text)):
        z = bias + sum([scores[w] for w in words])
        total += math.log1p(math.exp(z)) if z < 30 else z
        if z >= math.log(OFFENDING / (1 - OFFENDING)):
            worst.append({"sentence": place, "score": 1 / (1 + math.exp(-z))})
    return -math.expm1(-total), worst


def toxicity_of(text: Column, bias: float, weights: dict[bytes, float]) -> Column:
    """A struct of score and offending (sentence number from 0, score) for each text.

    A sentence ends at ``.``, ``!``, ``?`` or a line end. A null text counts as empty.
    """
    @F.pandas_udf("score double, offending array<struct<sentence: int, score: double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        scores = WordScores(weights)
        return pd.DataFrame([score_text(x, bias, scores) for x in texts], columns=["score", "offending"])

    return judge(text)


def learn(docs: DataFrame, labels: DataFrame) -> tuple[float, dict[bytes, float]]:
    """Fit on at most DOCUMENTS_PER_LABEL documents of each label outside the held-out fold."""
    marked = (labels.where("toxic in (0, 1)").where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
              .groupBy("doc_id").agg(F.max("toxic").alias("label")))
    chosen = sample_per_label(marked, DOCUMENTS_PER_LABEL)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id", "text").collect())
    return fit([r.text or "" for r in rows], [r.label for r in rows])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of a folder and name its offending sentences."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    bias, weights = learn(docs, table(spark, data_dir, "labels"))
    return (docs.withColumn("found", toxicity_of(F.col("text"), bias, weights))
            .select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "found.score",
                    (F.col("found.score") >= TOXIC).cast("int").alias("predicted"), "found.offending"))
