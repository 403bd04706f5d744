"""Groups of near-duplicate documents by the Jaccard similarity of word shingles.

Two sets that are similar enough share a token near the start of any common
order. Here tokens that few documents hold come first, so these prefixes are
selective. In a prefix, rare tokens are indexed one by one. Of frequent tokens a
longer prefix is taken, in which similar sets share two, and pairs of tokens are
indexed. Candidates are then verified on the whole texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .links import linked_groups
from .storage import ROW_ID, table, whole_rows, with_row_id, written

#: Tokens in more documents than this are frequent.
FREQUENT = 50
#: Frequency classes are looked up by this many bits of a token's hash: 8 MB for any corpus.
CLASS_BITS = 26
#: Sets up to this size index pairs of frequent tokens; larger ones, of which
#: there are few, single tokens, as their pairs would be too many.
PAIRED_SIZE = 400
PROFILE_PARTS = 128
DOCUMENTS_AT_A_TIME = 500
#: Candidates up to this number are sent to all executors to pick their texts.
BROADCAST_IDS = 2_000_000

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
MIX = np.uint64(0xBF58476D1CE4E5B9)
FACTORS = np.array([0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                    0x8EBC6AF09C88C6E3], np.uint64)
PIECE_BYTES = 1 << 16
SPACE = re.compile(rb"[\t-\r ]")
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=2)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2^bits powers of BASE and of its inverse, modulo 2^64."""
    found = []
    for factor in (BASE, INVERSE):
        row = np.ones(1, np.uint64)
        for i in range(bits):
            row = np.append(row, row * np.uint64(pow(factor, 2**i, 2**64)))
        found.append(row)
    return found[0], found[1]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * MIX
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, A-Z in lower case; words end at ASCII white space.

    Long texts are worked through in pieces, which end between words.
    """
    data = (text or "").encode().lower()
    found, start = [], 0
    while len(data) - start > PIECE_BYTES:
        space = SPACE.search(data, start + PIECE_BYTES)
        end = space.start() if space else len(data)
        found.append(piece_hashes(data[start:end]))
        start = end
    found.append(piece_hashes(data[start:]))
    return np.concatenate(found) if len(found) > 1 else found[0]


def piece_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~IS_SPACE[data], [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    up, down = powers(max(16, len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[:len(data)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct runs of ``words`` words as sorted hashes; a shorter text is one run."""
    hashes = word_hashes(text)
    width = min(words, len(hashes))
    if not width:
        return hashes
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total = total + hashes[i:len(hashes) - width + 1 + i] * FACTORS[i]
    return np.unique(mixed(total))


def count_tokens(frames: Iterable[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    """In how many of some documents each token occurs, by the upper half of its hash."""
    for frame in frames:
        for start in range(0, len(frame), DOCUMENTS_AT_A_TIME):
            tokens = [(shingles(text, words) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                      for text in frame["text"].iloc[start:start + DOCUMENTS_AT_A_TIME]]
            found, n = np.unique(np.concatenate(tokens), return_counts=True)
            yield pd.DataFrame({"token": found, "n": n.astype(np.int32)})


def classes_above(counts: DataFrame, most: int) -> np.ndarray:
    """A bit for each class of tokens, set if a token (token, n) in it counts more than ``most`` over all rows."""
    rows = (counts.groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") > most)
            .selectExpr(f"shiftrightunsigned(token, {32 - CLASS_BITS}) as part")
            .groupBy(F.expr("shiftright(part, 5) as place"))
            .agg(F.expr("bit_or(shiftleft(1L, part & 31)) as bits")).toPandas())
    found = np.zeros(2 ** (CLASS_BITS - 5), np.uint32)
    found[rows["place"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return found


def in_classes(tokens: np.ndarray, classes: np.ndarray) -> np.ndarray:
    part = tokens >> np.uint64(64 - CLASS_BITS)
    return classes[part >> np.uint64(5)] >> (part & np.uint64(31)).astype(np.uint32) & 1 > 0


def index_keys(tokens: np.ndarray, classes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a set, and how many of its tokens stand at or after each key's first token."""
    size = len(tokens)
    frequent = in_classes(tokens, classes)
    ordered = np.concatenate([tokens[~frequent], tokens[frequent]])
    rare = size - int(frequent.sum())
    prefix = size - -(-percent * size // 100) + 1
    keys, places = [ordered[:min(rare, prefix)]], [np.arange(min(rare, prefix))]
    common = np.arange(rare, min(size, prefix + 1))
    if rare < prefix and size <= PAIRED_SIZE:
        a, b = np.triu_indices(len(common), 1)
        keys.append(mixed(ordered[common[a]] * FACTORS[0] + ordered[common[b]] * FACTORS[1]))
        places.append(common[a])
    if rare < prefix and size * 100 >= PAIRED_SIZE * percent:
        keys.append(ordered[rare:prefix])
        places.append(np.arange(rare, prefix))
    return np.concatenate(keys).view(np.int64), size - np.concatenate(places)


def describe(frames: Iterable[pd.DataFrame], classes: np.ndarray, words: int, percent: int) -> Iterator[pd.DataFrame]:
    """Of each document the set's size, identity, profile (tokens in each part of the hash space) and keys."""
    for frame in frames:
        rows = []
        for text in frame["text"]:
            tokens = shingles(text, words)
            keys, rest = index_keys(tokens, classes, percent) if len(tokens) else ([], [])
            profile = np.bincount((tokens & np.uint64(PROFILE_PARTS - 1)).astype(np.int64), minlength=PROFILE_PARTS)
            rows.append((len(tokens), hashlib.blake2b(tokens.tobytes(), digest_size=16).digest(),
                         profile.astype("<i4").tobytes(), keys, rest))
        yield pd.concat([frame[[ROW_ID, "doc_id"]].reset_index(drop=True).astype({"doc_id": "Int64"}),
                         pd.DataFrame(rows, columns=["size", "set_id", "profile", "keys", "rest"])], axis=1)


def repeated_keys(frames: Iterable[pd.DataFrame], classes: np.ndarray) -> Iterator[pd.DataFrame]:
    """One row for each key of a set that another set may have as well."""
    for frame in frames:
        sizes = frame["keys"].map(len).to_numpy()
        keys, weights = (np.concatenate([np.empty(0, kind), *frame[c]]) for c, kind in (("keys", np.int64), ("rest", np.int32)))
        keep = in_classes(keys.view(np.uint64), classes)
        yield pd.DataFrame({"key": keys[keep], "id": np.repeat(frame[ROW_ID].to_numpy(), sizes)[keep],
                            "weight": weights[keep], "size": np.repeat(frame["size"].to_numpy(), sizes)[keep]})


def enough(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def of_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose row_id is in ``ids``, without moving the others if the ids are few."""
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, ROW_ID, "left_semi")


def similar_pairs(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of row ids whose sets are similar enough."""
    def could_be(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                a, b = (np.frombuffer(b"".join(frame[c]), "<i4").reshape(-1, PROFILE_PARTS)
                        for c in ("profile_a", "profile_b"))
                most = np.minimum(a, b).sum(axis=1)
                yield frame.loc[100 * most >= percent * (a.sum(axis=1) + b.sum(axis=1) - most), ["a", "b"]]

    def are(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: tuple[str, np.ndarray] = ("", shingles("", words))
        for frame in frames:
            keep = []
            for first, second in zip(frame["text_a"], frame["text_b"]):
                if first != known[0]:
                    known = first, shingles(first, words)
                other = shingles(second, words)
                shared = len(np.intersect1d(known[1], other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(known[1]) + len(other) - shared))
            yield frame.loc[keep, ["a", "b"]]

    pairs = written(pairs, "candidates")
    named = [F.explode(F.array("a", "b")).alias(ROW_ID)]
    profiles = written(of_ids(sets.select(ROW_ID, "profile"), pairs.select(*named).distinct()), "profiles")
    likely = written(pairs.join(profiles.toDF("a", "profile_a"), "a").join(profiles.toDF("b", "profile_b"), "b")
                     .mapInPandas(could_be, "a long, b long"), "likely-pairs")
    texts = written(of_ids(with_row_id(docs.select("text")), likely.select(*named).distinct()), "candidate-texts")
    return (likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .mapInPandas(are, "a long, b long"))


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of a stored table (doc_id, text) by similar sets of word shingles.

    Two documents are linked when their sets share at least ``percent`` percent
    of their union; groups hold all that is linked directly or through others. A
    text with fewer than ``words`` words is one shingle; a null text or one
    without words has none and is linked with nothing. Returns doc_id, n_shingles,
    component_id (the smallest doc_id of the group), kept (true for one row of
    each group: the smallest doc_id) and row_id. Repeated rows share a group.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    if not 1 <= words <= len(FACTORS) or not 50 <= percent <= 100:
        raise ValueError(f"shingles have 1 to {len(FACTORS)} words and similarity is 50 to 100 percent")
    shared = spark.sparkContext.broadcast(classes_above(docs.select("text").mapInPandas(
        lambda frames: count_tokens(frames, words), "token int, n int"), FREQUENT))
    sets = written(with_row_id(docs).mapInPandas(
        lambda frames: describe(frames, shared.value, words, percent),
        "row_id long, doc_id long, size int, set_id binary, profile binary, keys array<long>, rest array<int>"),
        "shingle-sets")
    # Equal sets are one item, named by its smallest row id.
    items = (sets.where("size > 0").groupBy("set_id").agg(F.min(ROW_ID).alias("item")))
    members = written(sets.select("doc_id", ROW_ID, "size", "set_id").join(items, "set_id", "left")
                      .select("doc_id", ROW_ID, "size", F.coalesce("item", ROW_ID).alias("item")), "set-members")
    single = members.where(F.col("item") == F.col(ROW_ID)).select(ROW_ID)
    # Most keys belong to one set only. They are left out before any key is moved.
    twice = spark.sparkContext.broadcast(classes_above(
        sets.select(F.explode("keys").alias("key")).selectExpr("int(shiftright(key, 32)) as token", "1 as n"), 1))
    postings = (sets.select(ROW_ID, "size", "keys", "rest")
                .mapInPandas(lambda frames: repeated_keys(frames, twice.value), "key long, id long, weight int, size int")
                .join(single.toDF("id"), "id", "left_semi"))

    def possible(a: str, b: str) -> Column:
        most = F.least(F.col(f"{a}weight"), F.col(f"{b}weight"))
        return enough(most, F.col(f"{a}size"), F.col(f"{b}size"), percent)

    groups = linked_groups(postings, possible, lambda pairs: similar_pairs(pairs, docs, sets, words, percent))
    placed = (members.join(groups.toDF("item", "root"), "item", "left")
              .withColumn("root", F.coalesce("root", "item")))
    first = placed.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW_ID)).alias("first"))
    return placed.join(first, "root").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.col("first.doc_id").alias("component_id"),
        (F.col(ROW_ID) == F.col(f"first.{ROW_ID}")).alias("kept"), ROW_ID)


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """The rows of a stored table that stay when one document of each group is kept."""
    kept = near_groups(docs).where("kept").select(ROW_ID)
    return whole_rows(docs).join(kept, ROW_ID, "left_semi").select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents of a folder that share nine tenths of their three-word shingles."""
    return near_groups(table(spark, data_dir, "documents"), words=3, percent=90)
