"""Merging by an agenda against the sentencepiece library. All texts are made up."""

import random
import sys

import pytest
from pyspark.sql import functions as F

from donorscope.llm import sentencepieces


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    odd = [None, "", " ", "  two  spaces ", "<s>x</s> <unk> <0x41>", "\x00a\x01", "▁a ▁▁ b", "é 漢字 🎉🎉", "a" * 3000,
           "\n\t x\r\n", " " * 77 + "a" + " " * 33, "​﻿ x", "� x", "word " * 20_000]
    ranges = [(32, 127), (0x20, 0xD7FF), (0x20, 0x21), (0x10000, 0x1FFFF)]
    return odd + ["".join(chr(draw.randrange(*draw.choice(ranges))) for _ in range(60)) for _ in range(300)]


def test_ids_and_texts_equal_the_library(texts):
    with open(sentencepieces.default_file(), "rb") as model:
        pieces = sentencepieces.Pieces(model.read())
    for text in texts:
        ids = pieces.library.encode(text or "")
        assert pieces.encode(text) == ids and pieces.decode(ids) == pieces.library.decode(ids)


def test_columns(spark, texts):
    docs = spark.createDataFrame([(i, t, 7, "f") for i, t in enumerate(texts + texts[:3])],
                                 "doc_id long, text string, n_tokens int, found string")
    ids = docs.select("text", sentencepieces.piece_ids(spark, F.col("text")).alias("ids"))
    back = ids.select("text", sentencepieces.piece_texts(spark, F.col("ids")).alias("back")).collect()
    assert all(r.back == (r.text or "").replace("▁", " ") for r in back)
    counts = docs.select(sentencepieces.piece_digests(spark, F.col("text")).alias("d"), F.size(
        sentencepieces.piece_ids(spark, F.col("text"))).alias("size")).select("d.n_tokens", "size").collect()
    assert all(r.n_tokens == r.size for r in counts) and len(counts) == len(texts) + 3
    assert docs.limit(0).select(sentencepieces.piece_ids(spark, F.col("text"))).count() == 0


def test_an_answer_unlike_the_library_s_is_an_error():
    import pandas as pd
    with open(sentencepieces.default_file(), "rb") as model:
        pieces = sentencepieces.Pieces(model.read())
    pieces.known["▁word"] = (5,)
    with pytest.raises(ValueError, match="otherwise"):
        sentencepieces.encode_batch(pieces, pd.Series(["a word"]))


def test_remembered_words_take_little_memory():
    draw = random.Random(2)
    with open(sentencepieces.default_file(), "rb") as model:
        pieces = sentencepieces.Pieces(model.read())
    pieces.encode(" ".join("".join(draw.choices("aeinorst", k=8)) for _ in range(20_000)))
    size = sys.getsizeof(pieces.known) + sum(map(sys.getsizeof, [*pieces.known, *pieces.known.values()]))
    assert size / pieces.remembered * sentencepieces.REMEMBERED_LETTERS < 250_000_000
