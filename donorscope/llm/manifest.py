"""A manifest of a table as a hash tree, in which a changed row is checked without reading the others.

Rows are leaves, eight consecutive nodes have one parent, and a parent is the
SHA-256 of its children's digests as hex text. Such a text is as long as one
block of the hash function, so the function's state between two children is
just eight numbers. Every parent keeps a copy of the state before each of its
children. To fold a new leaf into the root, the state before it is resumed with
the new digest and those of the siblings to its right; nothing to its left is
hashed again.

Each key value (such as a language) has a tree of its own, and the roots of
these trees are the leaves of a last one. Four levels of 4,096 neighbouring
nodes make one block, which a task builds or checks at a time.
"""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import global_row_number
from .storage import table, written

RUN = 8
LEVELS = 4
BLOCK = RUN**LEVELS
STRETCH = 2 * BLOCK
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
TAMPERED_ONE_IN = 3


def root_bits(number: int, degree: int) -> int:
    """The first 32 bits after the point of a number's square or cube root."""
    low, high, scaled = 0, number << 34, number << 32 * degree
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if middle**degree <= scaled else (low, middle - 1)
    return low % 2**32


PRIMES = [n for n in range(2, 312) if all(n % d for d in range(2, math.isqrt(n) + 1))]
INITIAL = np.array([root_bits(p, 2) for p in PRIMES[:8]], np.uint32)
ROUND_KEYS = np.array([root_bits(p, 3) for p in PRIMES], np.uint32)


def turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x >> np.uint32(bits) | x << np.uint32(32 - bits)


def compress(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """SHA-256 states (n, 8) after one more block (n, 16) each."""
    words = list(np.ascontiguousarray(blocks.T))
    a, b, c, d, e, f, g, h = start = np.ascontiguousarray(states.T)
    for i in range(64):
        if i >= 16:
            early, late = words[i - 15], words[i - 2]
            words.append(words[i - 16] + (turned(early, 7) ^ turned(early, 18) ^ early >> np.uint32(3))
                         + words[i - 7] + (turned(late, 17) ^ turned(late, 19) ^ late >> np.uint32(10)))
        new = (h + (turned(e, 6) ^ turned(e, 11) ^ turned(e, 25)) + (g ^ e & (f ^ g)) + ROUND_KEYS[i] + words[i])
        mixed = (turned(a, 2) ^ turned(a, 13) ^ turned(a, 22)) + (a & b | c & (a | b))
        a, b, c, d, e, f, g, h = new + mixed, a, b, c, d + new, e, f, g
    return (start + np.stack([a, b, c, d, e, f, g, h])).T


def finish(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The digests of messages of whole blocks, given their last states and numbers of blocks."""
    last = np.zeros((len(states), 16), np.uint32)
    last[:, 0], last[:, 15] = 1 << 31, 512 * blocks
    return compress(states, last)


def hex_blocks(digests: np.ndarray) -> np.ndarray:
    """The hex text of digests (n, 8) as blocks (n, 16)."""
    digits = digests[:, :, None] >> np.arange(28, -1, -4, dtype=np.uint32) & np.uint32(15)
    return (digits + 48 + 39 * (digits > 9)).astype(np.uint8).reshape(len(digests), 64).view(">u4").astype(np.uint32)


def hex_text(digests: np.ndarray) -> str:
    return digests.astype(">u4").tobytes().hex()


def numbers(data: bytes) -> np.ndarray:
    """Stored digests or states (n, 8)."""
    return np.frombuffer(data, ">u4").astype(np.uint32).reshape(-1, 8)


def packed(values: np.ndarray) -> bytes:
    return values.astype(">u4").tobytes()


def parents(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digests of each run of nodes, and the states (parents, RUN, 8) before each child."""
    state = np.repeat(INITIAL[None], -(-len(nodes) // RUN), axis=0)
    kept = np.zeros((len(state), RUN, 8), np.uint32)
    text = hex_blocks(nodes)
    for slot in range(RUN):
        kept[:, slot] = state
        children = text[slot::RUN]  # only the last parent can have fewer
        state = np.concatenate([compress(state[:len(children)], children), state[len(children):]])
    return finish(state, np.minimum(RUN, len(nodes) - RUN * np.arange(len(state)))), kept


@dataclass
class Level:
    """Neighbouring nodes and the states that their parents keep."""

    nodes: np.ndarray
    states: np.ndarray

    def fold(self, changed: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The parents' digests if the nodes at ``places`` were ``changed``, each by itself."""
        parent, slot = np.divmod(places, RUN)
        text = hex_blocks(self.nodes)
        state = compress(self.states[parent, slot], hex_blocks(changed))
        for step in range(1, RUN):
            more = np.flatnonzero((slot + step < RUN) & (places + step < len(text)))
            state[more] = compress(state[more], text[places[more] + step])
        return finish(state, np.minimum(RUN, len(text) - parent * RUN))

    def siblings(self) -> list[bytes]:
        """For each node the hex text of the others in its run."""
        text = hex_text(self.nodes).encode()
        runs = [text[i:i + 64 * RUN] for i in range(0, len(text), 64 * RUN)]
        return [runs[i // RUN][:64 * (i % RUN)] + runs[i // RUN][64 * (i % RUN) + 64:] for i in range(len(self.nodes))]


def seal(frame: pd.DataFrame) -> pd.DataFrame:
    """One row for a block of nodes (tree, place, size, digest): its levels and the digest above them."""
    frame = frame.sort_values("place")
    first, found, states = frame.iloc[0], [numbers(b"".join(frame["digest"]))], []
    while len(found) <= LEVELS and (first["size"] > BLOCK or len(found[-1]) > 1):
        above, kept = parents(found[-1])
        found.append(above)
        states.append(packed(kept))
    return pd.DataFrame([(first["tree"], first["place"] // BLOCK, first["size"], [packed(x) for x in found[:-1]], states,
                          packed(found[-1]))], columns=["tree", "block", "size", "levels", "states", "digest"])


def levels_of(block: pd.Series) -> list[Level]:
    return [Level(numbers(nodes), numbers(states).reshape(-1, RUN, 8))
            for nodes, states in zip(block["levels"], block["states"])]


def path_of(levels: list[Level], place: int) -> list[dict]:
    """The runs that hold a node and its ancestors within its block, lowest first."""
    found = []
    for level in levels:
        parent, slot = divmod(place, RUN)
        found.append({"slot": slot, "nodes": packed(level.nodes[parent * RUN:parent * RUN + RUN]),
                      "states": packed(level.states[parent])})
        place = parent
    return found


def paths_down(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The path to the root from each node of blocks that have their own ``path``."""
    for frame in frames:
        for _, row in frame.iterrows():
            levels = levels_of(row)
            count = len(levels[0].nodes) if levels else 1
            yield pd.DataFrame({"tree": [row["tree"]] * count, "block": row["block"] * BLOCK + np.arange(count),
                                "path": [path_of(levels, i) + list(row["path"]) for i in range(count)]})


def numbered(nodes: DataFrame, order: list[Column | str]) -> DataFrame:
    """Add each node's ``place`` in its tree, from 0, and the tree's ``size``."""
    ranked = (global_row_number(nodes, ["tree", *order], "position")
              .withColumn("stretch", F.floor(F.col("position") / STRETCH)))
    # A tree can hold most nodes, so it meets them in stretches instead of all in one task.
    trees = (ranked.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size"))
             .withColumn("stretch", F.explode(F.sequence(
                 F.floor(F.col("first") / STRETCH), F.floor((F.col("first") + F.col("size") - 1) / STRETCH)))))
    return (ranked.join(trees, ["tree", "stretch"]).withColumn("place", F.col("position") - F.col("first"))
            .drop("position", "first", "stretch"))


def grown(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all trees over ``nodes``, layer by layer, up to one block for each tree."""
    layers = []
    while not layers or not layers[-1].where(F.col("size") > BLOCK).isEmpty():
        layers.append(written(
            nodes.select("tree", "place", "size", "digest").groupBy("tree", F.floor(F.col("place") / BLOCK))
            .applyInPandas(seal, "tree string, block long, size long, levels array<binary>, "
                                 "states array<binary>, digest binary"), "manifest-blocks"))
        nodes = layers[-1].select("tree", F.col("block").alias("place"),
                                  F.ceil(F.col("size") / BLOCK).alias("size"), "digest")
    return layers


def paths(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The path to the root (tree, block, path) from each node of the lowest of ``layers``."""
    for layer in reversed(layers):
        above = layer.join(above, ["tree", "block"]).mapInPandas(paths_down, above.schema)
    return above


@dataclass
class Manifest:
    """The hash trees of a table: its leaves, their lowest blocks with the paths above, and the root."""

    leaves: DataFrame
    blocks: DataFrame
    root: str | None

    def fold(self, changed: Column) -> DataFrame:
        """Put ``changed`` (a digest, or null for the leaf as it is) in each leaf's place and work out the root.

        Returns the leaves' own columns with leaf, subroot, root, proof_sha256 (the digest of all siblings
        from the leaf to the root), folded_root, and verified (whether that is the root).
        """
        own = [c for c in self.leaves.columns if c not in ("tree", "place", "size", "digest")]
        types = "".join(f"`{c}` {self.leaves.schema[c].dataType.simpleString()}, " for c in own)
        root = self.root

        def folded(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
            rows, block = rows.sort_values("place"), block.iloc[0]
            node, places = numbers(b"".join(rows["changed"])), np.arange(len(rows))
            proofs = [hashlib.sha256() for _ in places]
            for level in levels_of(block):
                text = level.siblings()
                for proof, place in zip(proofs, places.tolist()):
                    proof.update(text[place])
                node, places = level.fold(node, places), places // RUN
            for step in block["path"]:
                level = Level(numbers(step["nodes"]), numbers(step["states"]).reshape(1, RUN, 8))
                text = level.siblings()[step["slot"]]
                for proof in proofs:
                    proof.update(text)
                node = level.fold(node, np.full(len(rows), step["slot"]))
            found = hex_text(node)
            found = [found[i:i + 64] for i in range(0, len(found), 64)]
            return rows[own].assign(leaf=[x.hex() for x in rows["digest"]], subroot=block["subroot"], root=root,
                                    proof_sha256=[p.hexdigest() for p in proofs], folded_root=found,
                                    verified=[x == root for x in found])

        leaves = (self.leaves.withColumn("changed", F.coalesce(changed, "digest"))
                  .groupBy("tree", F.floor(F.col("place") / BLOCK)))
        return leaves.cogroup(self.blocks.groupBy("tree", "block")).applyInPandas(
            folded, f"{types}leaf string, subroot string, root string, proof_sha256 string, "
                    "folded_root string, verified boolean")


def manifest(leaves: DataFrame, order: list[Column | str]) -> Manifest:
    """Build the hash trees over ``leaves`` (tree, digest, and columns to keep).

    The leaves of a tree stand in the given order, which must tell all different leaves apart; the trees
    stand in the order of their names.
    """
    leaves = numbered(leaves, order)
    layers = grown(leaves)
    tops = numbered(layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    upper = grown(tops)
    last = upper[-1].first()
    start = leaves.sparkSession.createDataFrame(
        [("", 0, [])], "tree string, block long, path array<struct<slot: int, nodes: binary, states: binary>>")
    above = (paths(upper, start).withColumnRenamed("block", "place").join(tops, ["tree", "place"])
             .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "path"))
    subroots = tops.select(F.col("name").alias("tree"), F.lower(F.hex("digest")).alias("subroot"))
    blocks = layers[0].join(paths(layers[1:], above), ["tree", "block"]).join(subroots, "tree")
    return Manifest(leaves, written(blocks, "manifest-paths"), last and bytes(last["digest"]).hex())


def row_digest(columns: dict[str, Column]) -> Column:
    """The SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns.values()]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def tampering_report(docs: DataFrame) -> DataFrame:
    """Build a manifest of documents, lower-case A-Z in a third of their texts, and check every document.

    Each language has a tree, its documents ordered by doc_id (null first). The third are those whose
    CRC-32 of the id as text is divisible by three; null ids are left alone. A text without A-Z is not
    changed by it and still verifies. Any column may be null; repeated rows are leaves of their own.
    """
    row = {c: F.col(c) for c in DOCUMENT_COLUMNS}
    capitals = string.ascii_uppercase
    lowered = {**row, "text": F.translate("text", capitals, capitals.lower())}
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED_ONE_IN == 0
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id",
                         row_digest(row).alias("digest"), F.when(hit, row_digest(lowered)).alias("tampered"))
    built = manifest(leaves, [F.col("doc_id").asc_nulls_first(), "digest"])
    return built.fold(F.col("tampered")).drop("tampered")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all documents of a folder, a third of them tampered with, against their manifest."""
    return tampering_report(table(spark, data_dir, "documents"))
