"""Encode and decode text with merge-type SentencePiece vocabularies.

A text starts as its single characters. An agenda holds every pair of
neighbouring symbols that together make a piece; the pair of highest score is
merged first (of equal ones the leftmost), which puts its new neighbours on the
agenda. In vocabularies whose pieces have a word mark only at their start, no
merge crosses the start of a word, so each word is worked out once and
remembered. Every Arrow batch is checked against the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import os
import re
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import table

SPACE = "▁"
#: Up to this length, looking through a plain list is the fastest agenda.
SHORT = 40
NEVER = float("inf")
#: Words of so many letters are remembered in each Python process, which takes about 200 MB.
REMEMBERED_LETTERS = 8_000_000


class Pieces:
    """Encoder and decoder for the vocabulary of a model file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.library.get_piece_size())
        self.labels = [self.library.id_to_piece(i) for i in every]
        self.bytes = {i: int(self.labels[i][1:-1], 16) for i in every if self.library.is_byte(i)}
        self.byte_ids = {value: i for i, value in self.bytes.items()}
        self.hidden = {i for i in every if self.library.is_control(i)}
        plain = [i for i in every if i not in self.bytes and i not in self.hidden and not self.library.is_unknown(i)]
        self.ids = {self.labels[i]: i for i in plain}
        self.order = {self.labels[i]: -self.library.get_score(i) for i in plain}
        # A byte of ASCII is a character by itself; the others are only together.
        self.texts = [chr(self.bytes[i]) if i in self.bytes else self.labels[i].replace(SPACE, " ") for i in every]
        self.unlike = self.hidden | {i for i, value in self.bytes.items() if value > 127}
        self.numbers = [str(i) for i in every]
        self.inner = any(SPACE in label.lstrip(SPACE) for label in self.ids)
        self.words = re.compile("(?s).+" if self.inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, tuple[int, ...]] = {}
        self.remembered = 0

    def merge(self, word: str) -> list[str]:
        """The pieces of a word by merging neighbours in order of score."""
        if len(word) > SHORT:
            return self.merge_long(word)
        order, symbols = self.order.get, list(word)
        agenda = [order(pair, NEVER) for pair in map(add, word, word[1:])]
        agenda.append(NEVER)
        while (best := min(agenda)) != NEVER:
            left = agenda.index(best)
            symbols[left] = pair = symbols[left] + symbols.pop(left + 1)
            del agenda[left]
            if left:
                agenda[left - 1] = order(symbols[left - 1] + pair, NEVER)
            if left + 1 < len(symbols):
                agenda[left] = order(pair + symbols[left + 1], NEVER)
        return symbols

    def merge_long(self, word: str) -> list[str]:
        """``merge`` with a heap as agenda, whose time does not grow with the square of the length."""
        order, symbols = self.order, list(word)
        agenda = [(order[pair], i, pair) for i, pair in enumerate(map(add, word, word[1:])) if pair in order]
        heapify(agenda)
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word)))
        symbols.append("")
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            # Symbols only grow, so a pair is still there if its two sides spell it.
            if not symbols[left] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = end = after[right]
            before[end] = left
            if (longer := pair + symbols[end]) in order and end < len(word):
                heappush(agenda, (order[longer], left, longer))
            if left and (longer := symbols[before[left]] + pair) in order:
                heappush(agenda, (order[longer], before[left], longer))
        return [s for s in symbols if s]

    def word_ids(self, word: str) -> tuple[int, ...]:
        found: list[int] = []
        for piece in self.merge(word):
            if piece in self.ids:
                found.append(self.ids[piece])
            elif self.byte_ids:
                found += [self.byte_ids[b] for b in piece.encode()]
            else:
                found.append(self.library.unk_id())
        return tuple(found)

    def encode(self, text: str | None) -> list[int]:
        """The ids of a text, without marks for its begin or end; a null text has none."""
        if self.remembered > REMEMBERED_LETTERS:
            self.known.clear()
            self.remembered = 0
        text = self.library.normalize(text or "")
        if self.inner or SPACE * 2 in text:
            words = self.words.findall(text)
        else:  # the same words, found faster
            words = text.replace(SPACE, " " + SPACE).split(" ")
        for word in set(words).difference(self.known):
            self.known[word] = self.word_ids(word)
            self.remembered += len(word)
        return list(chain.from_iterable(map(self.known.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text of encoded ids; the space that encoding puts first is taken off again."""
        if self.unlike.isdisjoint(ids):
            return "".join(map(self.texts.__getitem__, ids)).removeprefix(" ")
        raw = b"".join(bytes([self.bytes[i]]) if i in self.bytes else self.texts[i].encode()
                       for i in ids if i not in self.hidden)
        return raw.decode(errors="replace").removeprefix(" ")


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(spark: SparkSession, file: str | None):
    """Broadcast a model file, whose size is fixed; each Python process compiles it once."""
    with open(file or default_file(), "rb") as model:
        return spark.sparkContext.broadcast(model.read())


COMPILED: dict[bytes, Pieces] = {}


def compiled(model: bytes) -> Pieces:
    name = hashlib.sha256(model).digest()
    if name not in COMPILED:
        COMPILED[name] = Pieces(model)
    return COMPILED[name]


def encode_batch(pieces: Pieces, texts: pd.Series) -> list[list[int]]:
    """The ids of each text; raises an error if the library finds others."""
    found = [pieces.encode(text) for text in texts]
    for place, ids in enumerate(pieces.library.encode(texts.fillna("").tolist(), num_threads=1)):
        if ids != found[place]:
            raise ValueError(f"the sentencepiece library encodes this text otherwise: {texts.iloc[place]!r:.200}")
    return found


def piece_ids(spark: SparkSession, text: Column, file: str | None = None) -> Column:
    """The ids of each text as an array; a null text counts as empty."""
    model = read_model(spark, file)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(encode_batch(compiled(model.value), texts))

    return encode(text)


def piece_texts(spark: SparkSession, ids: Column, file: str | None = None) -> Column:
    """The text of each array of ids; null for null."""
    model = read_model(spark, file)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return rows.map(lambda x: compiled(model.value).decode(list(x)), na_action="ignore")

    return decode(ids)


def piece_digests(spark: SparkSession, text: Column, file: str | None = None) -> Column:
    """Number and hash of each text's ids, and the hash of the text decoded from them."""
    model = read_model(spark, file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        pieces = compiled(model.value)
        return pd.DataFrame([
            (len(ids), hashlib.sha256(",".join(map(pieces.numbers.__getitem__, ids)).encode()).hexdigest(),
             hashlib.sha256(pieces.decode(ids).encode()).hexdigest()) for ids in encode_batch(pieces, texts)],
            columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document of a folder; return counts and hashes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.withColumn("found", piece_digests(spark, F.col("text"))).select("doc_id", "found.*")
