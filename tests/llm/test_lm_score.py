import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorscope.llm import lm_score

GREEK = ("η θάλασσα είναι ήρεμη το πρωί και ο ψαράς φεύγει από το λιμάνι με τη βάρκα του . "
         "το βράδυ γυρίζει στο σπίτι και η γυναίκα του ψήνει ψωμί για τα παιδιά .")


@pytest.fixture(scope="module")
def texts():
    """Sentences made up for the test, and rows that a table may hold by accident."""
    draw = random.Random(3)
    subjects, verbs, objects = ("the dog", "a cat", "our friend"), ("sees", "likes", "finds"), ("the house .", "a tree .", "water .")
    found = [" ".join(f"{draw.choice(subjects)} {draw.choice(verbs)} {draw.choice(objects)}" for _ in range(40))
             for _ in range(60)]
    greek = GREEK.split(" . ")
    found += [" . ".join(draw.choices(greek, k=12)) for _ in range(20)]
    return [*found, None, "", " \n", "once", found[0], "word " * 250_000]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("scored") / "docs.parquet")
    rows = [(i if i else None, text, 1, 2) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words int, row_id int").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def model(docs):
    return lm_score.learn(docs)


def test_words_and_marks_are_told_apart():
    text = "«Oh, no!» she said...\u00a0" + "x" * 99 + ". 東京、 naïve"
    expected = [lm_score.word_number(word) for word in lm_score.WORD.findall(text.lower())]
    assert lm_score.word_numbers(text).tolist() == expected and len(expected) == 16
    assert not len(lm_score.word_numbers(None))


def test_counts_cover_the_whole_corpus(texts, model):
    expected = Counter(n for text in texts for n in lm_score.word_numbers(text).tolist())
    assert {r.word: r.n for r in model.counts.collect()} == expected


@pytest.mark.parametrize("frequent", [None, 5])
def test_scores_equal_the_sum_over_words(texts, docs, model, frequent, monkeypatch):
    """Each word by itself, from its own context; also with most words outside the network."""
    if frequent:
        monkeypatch.setattr(lm_score, "FREQUENT", frequent)
        model = lm_score.learn(docs)
    net, counts = model.network, Counter({r.word: r.n for r in model.counts.collect()})
    found = {r.doc_id: r for r in lm_score.log_likelihoods(docs, model).collect()}
    assert len(found) == len(texts)
    for i in (1, 65, 83, 84):
        numbers = lm_score.word_numbers(texts[i])
        classes, rows, share, rare = net.look_up(numbers)
        total = 0.0
        for place, number in enumerate(numbers.tolist()):
            near = [[rows[place + o] if 0 <= place + o < len(rows) else lm_score.EDGE] for o in lm_score.OFFSETS]
            chances = net.probabilities(net.hidden(np.array(near)))[:, 0]
            assert chances.sum() == pytest.approx(1, abs=1e-4)
            total += np.log(chances[classes[place]]) + share[place] + (np.log(counts[number]) if rare[place] else 0)
        assert found[i].n_words == len(numbers) and found[i].log_likelihood == pytest.approx(total, rel=1e-4)
    assert found[84].log_likelihood == pytest.approx(found[None].log_likelihood, rel=1e-6)
    assert all((found[i].n_words, found[i].log_likelihood, found[i].mean_log_likelihood) == (0, 0.0, None) for i in (80, 81, 82))
    assert found[85].n_words == 250_000


def test_sense_scores_above_disorder(spark, texts, model, tmp_path):
    draw = random.Random(0)

    def mixed_letters(text):
        return " ".join("".join(draw.sample(word, len(word))) for word in text.split())

    def mixed_words(text):
        words = text.split()
        return " ".join(draw.sample(words, len(words)))

    rows = [(10 * i + k, change(texts[i])) for i in (1, 2, 65, 66) for k, change in enumerate((str, mixed_letters, mixed_words))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    found = {r.doc_id: r.mean_log_likelihood
             for r in lm_score.log_likelihoods(spark.read.parquet(str(tmp_path / "t")), model).collect()}
    for i in (1, 2, 65, 66):
        assert found[10 * i] > found[10 * i + 1] + 1 and found[10 * i] > found[10 * i + 2] + 0.1


def test_no_rows(docs):
    none = docs.where(F.lit(False))
    assert not lm_score.log_likelihoods(none, lm_score.learn(none)).count()
