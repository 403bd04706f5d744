"""Byte-pair encoding and decoding with a deterministic automaton.

The automaton reads tokens and accepts exactly the token sequences that the
merge rules produce. It starts as one state that reads every base symbol. Each
rule ``a + b`` then adds a gadget: after ``a`` follows a copy of the old state
that no longer reads ``b``, and a new arc ``ab`` leads where ``b`` would have
led. All arcs of one token lead to one state, so the copies after a token form a
row, and a few numbers a state stand for its arcs.

One accepted token sequence spells a word. Encoding looks for it from left to
right, step by step through the table of states and tokens. Decoding writes the
labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import table

WORD_END = "</w>"
#: What a word of the vocabulary can be: a contraction, letters, one digit or other marks.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Python also splits at these four control characters; Unicode has them as no white space.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
REMEMBERED_STEPS, REMEMBERED_WORDS, REMEMBERED_CHUNKS = 500_000, 500_000, 200_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class BpeAutomaton:
    """Encoder and decoder for a vocabulary with merges and word ends."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        self.special = special
        self.labels = [""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for label, i in [*vocabulary.items(), *special.items()]:
            self.labels[i] = label
        size = len(self.labels)
        # Of each token: the rule that made it, its left part, and the state it leads to.
        self.made, self.left, self.target = array("i", [0] * size), array("i", [0] * size), array("i", [0] * size)
        # Of each token that lost an arc: the state it led to before, and the first rule that took one.
        self.before, self.first = array("i", [0] * size), array("i", [0] * size)
        # Of each state: the rule that made it and the token it follows. State 0 reads everything.
        self.born, self.after = array("i", [0]), array("i", [0])
        # The rule by which the second token of a pair was taken from the states after the first.
        self.taken: dict[int, int] = {}
        self.dead: set[int] = set()
        self.steps: dict[int, bool] = {}
        for rule, (a, b) in enumerate(merges, 1):
            self.add_gadget(rule, vocabulary[a], vocabulary[b], vocabulary[a + b])
        # Tokens by what they spell, inside a word and at its end, and the longest for each two first symbols.
        self.inner, self.final, self.reach = {}, {}, {}
        for label, i in vocabulary.items():
            if i in self.dead:
                continue
            spelled = label.removesuffix(WORD_END)
            (self.inner if spelled == label else self.final)[spelled] = i
            self.reach[spelled[:2]] = max(self.reach.get(spelled[:2], 1), len(spelled))
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.symbols = byte_symbols()

    def add_gadget(self, rule: int, a: int, b: int, merged: int) -> None:
        if a in self.dead or b in self.dead or not self.reads(self.target[a], b):
            self.dead.add(merged)
            return
        self.made[merged], self.left[merged] = rule, a
        self.target[merged] = self.target[b]
        if not self.first[a]:
            self.before[a], self.first[a] = self.target[a], rule
        self.taken[a << 32 | b] = rule
        self.born.append(rule)
        self.after.append(a)
        self.target[a] = len(self.born) - 1

    def reads(self, state: int, token: int) -> bool:
        """Whether a state has an arc for a token.

        The states after one token are copies in a row, each without one more arc.
        A token made since a copy got an arc there if its left part had one; an
        older token has one if the first state of the row had and no rule took it.
        """
        while state:
            token_before, newest = self.after[state], self.born[state]
            while True:
                if self.taken.get(token_before << 32 | token, newest + 1) <= newest:
                    return False
                if self.made[token] < self.first[token_before]:
                    break
                newest = min(newest, self.made[token])
                token = self.left[token]
            state = self.before[token_before]
        return True

    def follows(self, state: int, token: int) -> bool:
        """``reads`` with a table of the steps taken before."""
        step = state << 32 | token
        fits = self.steps.get(step)
        if fits is None:
            if len(self.steps) > REMEMBERED_STEPS:
                self.steps.clear()
            fits = self.steps[step] = self.reads(state, token)
        return fits

    def encode_word(self, word: str) -> bytes:
        """The token ids of one word, given as byte symbols.

        Longer tokens are tried first, which is nearly always right; where no arc
        leads on, the last token is given back and the next shorter one tried.
        """
        size = len(word)
        found, path, stuck = [], [(0, 0, self.reach.get(word[:2], 1))], set()
        while path:
            start, state, length = path.pop()
            length = min(length, size - start)
            while length:
                end = start + length
                token = self.inner.get(word[start:end]) if end < size else self.final.get(word[start:])
                length -= 1
                if token is None or (end, token) in stuck or not (state == 0 or self.follows(state, token)):
                    continue
                found.append(token)
                if end == size:
                    return array("I", found).tobytes()
                path.append((start, state, length))
                start, state, length = end, self.target[token], min(self.reach.get(word[end:end + 2], 1), size - end)
            if found:
                stuck.add((start, found.pop()))
        raise ValueError(f"no token sequence spells {word!r}")

    def encode_chunk(self, chunk: str) -> bytes:
        """The ids of a piece of text without white space, as unsigned 32-bit integers."""
        found = []
        for part in self.marks.split(chunk) if self.marks else [chunk]:
            if part in self.special:
                found.append(array("I", [self.special[part]]).tobytes())
                continue
            # Each letter is lowered by itself: a sigma at the end of a word stays a plain one.
            for word in WORDS.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()):
                ids = self.words.get(word)
                if ids is None:
                    if len(self.words) > REMEMBERED_WORDS:
                        self.words.clear()
                    symbols = word if word.isalpha() and word.isascii() else "".join(
                        [self.symbols[b] for b in word.encode()])
                    ids = self.words[word] = self.encode_word(symbols)
                found.append(ids)
        return b"".join(found)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        text = text or ""
        known = self.chunks
        parts = []
        for chunk in WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split():
            ids = known.get(chunk)
            if ids is None:
                if len(known) > REMEMBERED_CHUNKS:
                    known.clear()
                ids = known[chunk] = self.encode_chunk(chunk)
            parts.append(ids)
        return b"".join(parts)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as a list; those of all texts lie in one buffer, four bytes each."""
        ids, ends = bytearray(), [0]
        for text in texts:
            ids += self.encode(text.as_py())
            ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    def decode(self, ids: bytes) -> str:
        """The labels of the tokens, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, memoryview(ids).cast("I")))


def read_vocabulary(file: str) -> BpeAutomaton:
    """Compile the automaton from a vocabulary file in the JSON format of public BPE tokenizers."""
    content = json.loads(Path(file).read_text(encoding="utf-8"))
    model = content["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    vocabulary = {label: i for label, i in model["vocab"].items() if label not in special}
    return BpeAutomaton(vocabulary, merges, special)


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_ids(spark: SparkSession, text: Column, file: str | None = None) -> Column:
    """The token ids of each text, as an array; a null text counts as empty.

    The driver compiles the vocabulary, whose size is fixed, and broadcasts it.
    """
    shared = spark.sparkContext.broadcast(read_vocabulary(file or default_file()))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return shared.value.encode_all(texts)

    return encode(text)


def token_digests(spark: SparkSession, text: Column, file: str | None = None) -> Column:
    """Number and hash of each text's token ids, and the hash of the text decoded from them."""
    shared = spark.sparkContext.broadcast(read_vocabulary(file or default_file()))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            ids = shared.value.encode(text)
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(shared.value.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def tokenize(docs: DataFrame, file: str | None = None) -> DataFrame:
    """Add the token ids of each text as ``tokens``, replacing a column of that name."""
    return docs.withColumn("tokens", token_ids(docs.sparkSession, F.col("text"), file))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document of a folder; return counts and hashes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.withColumn("found", token_digests(spark, F.col("text"))).select("doc_id", "found.*")
