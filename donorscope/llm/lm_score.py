"""Score documents by the pseudo-likelihood of their words.

Each word is hidden in turn and predicted from the two words on either side. The
probability of a word has two factors: a small network gives that of its class,
and the word's share of its class comes from counts over the whole corpus. The
counts of frequent words travel with the network; those of all others stay a
table, which grows with the corpus and is joined. The network is trained in every
partition of the corpus on all of its words, and the weights are averaged.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import ROW_ID, table, with_row_id, written

WORD = re.compile(r"\w+|[^\w\s]")
RUN = re.compile(r"\S+")
#: Texts of more letters are cut one run at a time, to hold no long list of them.
LONG_TEXT = 1_000_000
REMEMBERED_RUNS, REMEMBERED_LETTERS = 500_000, 40
#: Classes of rare words, by their last two letters; the lowest bits of a word's number hold its ending.
ENDINGS = 32
#: Words whose counts travel with the network, those of them with weights of their own, and their classes.
FREQUENT, OWN_WEIGHTS, FREQUENT_CLASSES = 30_000, 4_000, 96
CLASSES = FREQUENT_CLASSES + ENDINGS
EDGE = OWN_WEIGHTS + CLASSES
OFFSETS = (-2, -1, 1, 2)
HIDDEN, BATCH, RATE = 32, 2_048, 0.05
#: Words of several texts that are worked on at a time.
BLOCK = 100_000
#: Numbers of the network that are averaged at a time.
PART = 16_384


def word_number(word: str) -> int:
    """A hash of the word, with the class of its ending in the lowest bits."""
    return (xxhash.xxh64_intdigest(word) >> 1 & -ENDINGS) + zlib.crc32(word[-2:].encode()) % ENDINGS


class RunNumbers(dict):
    """The numbers of the words and marks in each run of text without white space.

    Most runs occur often, so short ones are remembered.
    """

    def __missing__(self, run: str) -> tuple[int, ...]:
        found = (word_number(run),) if run.isalnum() else tuple(map(word_number, WORD.findall(run)))
        if len(run) <= REMEMBERED_LETTERS:
            if len(self) >= REMEMBERED_RUNS:
                self.clear()
            self[run] = found
        return found


NUMBERS = RunNumbers()


def word_numbers(text: str | None) -> np.ndarray:
    """The numbers of the words and marks of a text in lower case; a null text has none."""
    text = (text or "").lower()
    runs = text.split() if len(text) <= LONG_TEXT else (match.group() for match in RUN.finditer(text))
    return np.fromiter(chain.from_iterable(map(NUMBERS.__getitem__, runs)), np.int64)


def blocks(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """The rows of ``frames`` with the word numbers of their texts, about BLOCK words at a time."""
    for frame in frames:
        start, size, texts = 0, 0, []
        for place, text in enumerate(frame["text"], 1):
            texts.append(word_numbers(text))
            size += len(texts[-1])
            if size >= BLOCK or place == len(frame):
                yield frame.iloc[start:place], texts
                start, size, texts = place, 0, []


def count_words(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting, size = [], 0
    for _, texts in blocks(frames):
        waiting += texts
        size += sum(map(len, texts))
        if size >= 10 * BLOCK:
            yield pd.DataFrame(dict(zip(("word", "n"), np.unique(np.concatenate(waiting), return_counts=True))))
            waiting, size = [], 0
    if size:
        yield pd.DataFrame(dict(zip(("word", "n"), np.unique(np.concatenate(waiting), return_counts=True))))


class WindowNetwork:
    """Predicts the class of a word from the two words on either side.

    ``words`` and ``counts`` are those of the frequent words, most frequent first,
    and ``endings`` how often rare words of each ending occur.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, endings: np.ndarray, seed: int = 0):
        # Classes of frequent words hold about equal shares of the square roots of their counts.
        mass = np.cumsum(np.sqrt(counts))
        classes = np.minimum(mass / max(mass[-1:].sum(), 1) * FREQUENT_CLASSES, FREQUENT_CLASSES - 1).astype(np.int64)
        totals = np.append(np.bincount(classes, counts, FREQUENT_CLASSES), endings + 1.0)
        order = np.argsort(words)
        self.words, self.classes, self.rank = words[order], classes[order], order
        self.share = np.log(counts / totals[classes])[order]
        self.ending_totals = np.log(endings + 1.0)
        draw = np.random.default_rng(seed)
        self.inputs = draw.normal(0, 0.1, (len(OFFSETS), EDGE + 1, HIDDEN)).astype(np.float32)
        self.outputs = draw.normal(0, 0.1, (HIDDEN + 1, CLASSES)).astype(np.float32)
        self.outputs[-1] = np.log((totals + 1) / (totals + 1).sum())

    @property
    def weights(self) -> np.ndarray:
        return np.concatenate([self.inputs.ravel(), self.outputs.ravel()])

    @weights.setter
    def weights(self, values: np.ndarray) -> None:
        inputs, outputs = np.split(values.astype(np.float32), [self.inputs.size])
        self.inputs, self.outputs = inputs.reshape(self.inputs.shape), outputs.reshape(self.outputs.shape)

    def look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each word its class, its row of input weights, the logarithm of its share, and whether it is rare.

        The share of a rare word lacks its count, which only the table knows.
        """
        ending = numbers % ENDINGS
        if not len(self.words):
            classes = FREQUENT_CLASSES + ending
            return classes, OWN_WEIGHTS + classes, -self.ending_totals[ending], np.ones(len(numbers), bool)
        place = np.minimum(np.searchsorted(self.words, numbers), len(self.words) - 1)
        rare = self.words[place] != numbers
        classes = np.where(rare, FREQUENT_CLASSES + ending, self.classes[place])
        own = ~rare & (self.rank[place] < OWN_WEIGHTS)
        return (classes, np.where(own, self.rank[place], OWN_WEIGHTS + classes),
                np.where(rare, -self.ending_totals[ending], self.share[place]), rare)

    def contexts(self, texts: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
        """The input rows of the neighbours of each word, one column for each offset."""
        sizes = np.array([len(text) for text in texts])
        padded = np.full(len(rows) + 2 * len(texts) + 2, EDGE, np.uint16)
        places = np.arange(len(rows)) + 2 * np.repeat(np.arange(1, len(texts) + 1), sizes)
        padded[places] = rows
        return np.stack([padded[places + offset] for offset in OFFSETS])

    def hidden(self, context: np.ndarray) -> np.ndarray:
        """One row for each word, with a constant 1 at its end."""
        found = np.ones((context.shape[1], HIDDEN + 1), np.float32)
        total = self.inputs[0].take(context[0], axis=0)
        for weights, rows in zip(self.inputs[1:], context[1:]):
            total += weights.take(rows, axis=0)
        np.tanh(total, out=found[:, :-1])
        return found

    def probabilities(self, hidden: np.ndarray) -> np.ndarray:
        """The probability of each class, one column for each word."""
        scores = self.outputs.T @ hidden.T
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores

    def log_probabilities(self, context: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The logarithm of the probability of each word's class."""
        found = np.empty(len(classes), np.float32)
        for start in range(0, len(classes), BATCH):
            part = slice(start, start + BATCH)
            every = self.probabilities(self.hidden(context[:, part]))
            found[part] = every[classes[part], np.arange(every.shape[1])]
        return np.log(np.maximum(found, 1e-30), dtype=float)

    def train(self, blocks_of_texts: Iterable[list[np.ndarray]]) -> int:
        """Go through texts once and return how many words they hold; steps shrink with the slopes seen so far."""
        draw, trained = np.random.default_rng(0), 0
        seen_in, seen_out = np.full(self.inputs.shape[:2], 1e-6, np.float32), np.full_like(self.outputs, 1e-6)
        for texts in blocks_of_texts:
            classes, rows, _, _ = self.look_up(np.concatenate(texts))
            context = self.contexts(texts, rows)
            trained += len(classes)
            order = draw.permutation(len(classes))
            for start in range(0, len(order), BATCH):
                chosen = order[start:start + BATCH]
                near, hidden = context[:, chosen], self.hidden(context[:, chosen])
                error = self.probabilities(hidden)
                error[classes[chosen], np.arange(len(chosen))] -= 1
                error /= len(chosen)
                back = (error.T @ self.outputs[:-1].T) * (1 - hidden[:, :-1] ** 2)
                slope = (error @ hidden).T
                seen_out += slope**2
                self.outputs -= RATE * slope / np.sqrt(seen_out)
                for weights, seen, ids in zip(self.inputs, seen_in, near):
                    by_row = np.argsort(ids, kind="stable")
                    ordered = ids[by_row]
                    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
                    slope, changed = np.add.reduceat(back[by_row], starts, axis=0), ordered[starts]
                    seen[changed] += (slope**2).mean(axis=1)
                    weights[changed] -= RATE * slope / np.sqrt(seen[changed])[:, None]
        return trained


@dataclass
class WordModel:
    """A trained network and the table of all word counts (word, n)."""

    network: WindowNetwork
    counts: DataFrame


def averaged_weights(docs: DataFrame, network: WindowNetwork) -> np.ndarray:
    """Train a copy of ``network`` on each partition of ``docs`` and average the weights by words."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def train(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = WindowNetwork.__new__(WindowNetwork)
        own.__dict__.update(shared.value.__dict__)
        own.weights = shared.value.weights
        words = own.train(texts for _, texts in blocks(frames) if sum(map(len, texts)))
        if words:
            parts = np.split(own.weights, range(PART, own.weights.size, PART))
            yield pd.DataFrame({"part": range(len(parts)), "words": words, "weights": [p.tobytes() for p in parts]})

    def average(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        words: dict[int, int] = {}
        for frame in frames:
            for part, n, weights in zip(frame["part"], frame["words"], frame["weights"]):
                sums[part] = sums.get(part, 0) + n * np.frombuffer(weights, np.float32).astype(float)
                words[part] = words.get(part, 0) + n
        yield pd.DataFrame({"part": list(sums), "weights": [(sums[p] / words[p]).tobytes() for p in sums]})

    trained = docs.select("text").mapInPandas(train, "part int, words long, weights binary")
    found = trained.repartition("part").mapInPandas(average, "part int, weights binary").toPandas().sort_values("part")
    return np.frombuffer(b"".join(found["weights"])) if len(found) else network.weights


def learn(docs: DataFrame, passes: int = 1) -> WordModel:
    """Count the words of all texts and train a network on them, going ``passes`` times through the corpus.

    The counts of FREQUENT words and one set of weights come to the driver, whatever the size of the corpus.
    """
    counts = written(docs.select("text").mapInPandas(count_words, "word long, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    endings = np.zeros(ENDINGS)
    for row in counts.groupBy((F.col("word") % ENDINGS).alias("ending")).agg(F.sum("n").alias("n")).collect():
        endings[row.ending] = row.n
    words, n = frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(float)
    network = WindowNetwork(words, n, endings - np.bincount(words % ENDINGS, n, ENDINGS))
    for _ in range(passes):
        network.weights = averaged_weights(docs, network)
    return WordModel(network, counts)


def score_texts(network: WindowNetwork, texts: list[np.ndarray]) -> pd.DataFrame:
    """For each text its number of words, the sum of all that the network knows of them, and its rare words."""
    classes, rows, share, rare = network.look_up(np.concatenate(texts))
    found = network.log_probabilities(network.contexts(texts, rows), classes) + share
    sizes = [len(text) for text in texts]
    ends = np.cumsum(sizes)
    return pd.DataFrame({"n_words": sizes, "known": np.diff(np.append(0.0, np.cumsum(found))[np.append(0, ends)]),
                         "rare": [text[kept] for text, kept in zip(texts, np.split(rare, ends[:-1]))]})


def log_likelihoods(docs: DataFrame, model: WordModel) -> DataFrame:
    """Score the texts of a stored table (doc_id, text): doc_id, n_words, log_likelihood (the sum) and its mean by word.

    Every row is scored, repeated ones too. A null or empty text has no words, the sum 0 and no mean.
    A word that the model's corpus lacks counts as half an occurrence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.network)

    @F.pandas_udf("n_words long, known double, rare array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([score_texts(shared.value, part) for _, part in blocks([texts.to_frame("text")])])

    scored = written(with_row_id(docs.select("doc_id", "text")).withColumn("found", score("text"))
                     .select(ROW_ID, "doc_id", "found.*"), "known-words")
    # Outside the frequent words none is common, so no key of this join is hot.
    rare = (scored.select(ROW_ID, F.explode("rare").alias("word")).join(model.counts, "word", "left")
            .groupBy(ROW_ID).agg(F.sum(F.log(F.coalesce("n", F.lit(0.5)))).alias("counted")))
    total = F.col("known") + F.coalesce("counted", F.lit(0.0))
    return (scored.drop("rare").join(rare, ROW_ID, "left")
            .select("doc_id", "n_words", total.alias("log_likelihood"),
                    F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood")))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of a folder with a model of the whole folder."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return log_likelihoods(docs, learn(docs))
