"""Approximate nearest neighbours by largest inner product.

Vectors are dealt to shards of bounded size. Each shard gets a hierarchical
navigable small-world graph, stored as one row of flat arrays. A query walks the
graph of every shard, and the shards' results are merged.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import table, written

SHARD_VECTORS = 8_192
#: Queries that meet a graph in one task, and those that walk it at once.
QUERY_BLOCK, WALKERS = 8_192, 512
#: Links a node chooses on the ground layer (half as many above), and how many it may hold.
LINKS, HELD = 24, 48
#: Links to the nodes of largest inner product, besides those by direction.
STRONG_LINKS = 16
CANDIDATES, BEAM = 64, 96
NEIGHBOURS, QUERY_EVERY = 20, 20


def choose_links(vectors: np.ndarray, nodes: np.ndarray, links: int, held: int) -> np.ndarray:
    """Link the nodes of a layer to near ones in different directions, both ways.

    Of the nearest candidates a node takes those that are nearer to it than to
    any it has taken. Returns a row of ``held`` node numbers each, -1 where free.
    """
    own = vectors[nodes]
    count = min(CANDIDATES, len(nodes) - 1)
    starts, ends, weights = [], [], []
    for begin in range(0, len(nodes) if count else 0, 256):
        block = own[begin:begin + 256]
        near = block @ own.T
        near[np.arange(len(block)), np.arange(begin, begin + len(block))] = -np.inf
        found = np.argpartition(-near, count - 1, axis=1)[:, :count]
        found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1), 1)
        score = np.take_along_axis(near, found, 1)
        among = np.einsum("bcd,bed->bce", own[found], own[found], optimize=True)
        taken = np.zeros(found.shape, bool)
        for c in range(count):
            taken[:, c] = ((among[:, c] * taken).max(axis=1, where=taken, initial=-np.inf) < score[:, c]) & (
                taken.sum(axis=1) < links)
        rows, places = np.nonzero(taken)
        starts.append(rows + begin)
        ends.append(found[rows, places])
        weights.append(score[rows, places])
    table_of = np.full((len(nodes), held), -1, np.int32)
    if not starts:
        return table_of
    a, b, w = map(np.concatenate, (starts, ends, weights))
    pairs = np.unique(np.concatenate([a * len(nodes) + b, b * len(nodes) + a]), return_index=True)
    a, b, w = pairs[0] // len(nodes), pairs[0] % len(nodes), np.concatenate([w, w])[pairs[1]]
    order = np.lexsort((-w, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    fits = place < held
    table_of[a[fits], place[fits]] = nodes[b[fits]]
    return table_of


def strongest(vectors: np.ndarray, nodes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The nodes of a layer with the largest inner products with each, -1 where ``known`` links have them."""
    own, count = vectors[nodes], min(STRONG_LINKS, len(nodes) - 1)
    found = np.full((len(nodes), count), -1, np.int32)
    for begin in range(0, len(nodes) if count else 0, 512):
        near = own[begin:begin + 512] @ own.T
        near[np.arange(len(near)), np.arange(begin, begin + len(near))] = -np.inf
        best = nodes[np.argpartition(-near, count - 1, axis=1)[:, :count]]
        best[(best[:, :, None] == known[begin:begin + 512, None, :]).any(axis=2)] = -1
        found[begin:begin + 512] = best
    return found


def build_graph(vectors: np.ndarray, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """The layers of a graph, ground first: their nodes and the flat neighbour arrays.

    Nodes are linked by direction, whatever their lengths, so that a walk can go anywhere. As long
    vectors have large inner products with many others, each node is linked to its strongest ones too.
    """
    directions = vectors / np.sqrt((vectors.astype(np.float64)**2).sum(axis=1))[:, None].astype(np.float32)
    level = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / math.log(LINKS / 2))
    layers = []
    for height in range(int(level.max()) + 1):
        nodes = np.flatnonzero(level >= height)
        links = choose_links(directions, nodes, *((LINKS, HELD) if not height else (LINKS // 2, LINKS)))
        layers.append((nodes, np.append(links, strongest(vectors, nodes, links), axis=1)))
    return layers


def walk(vectors: np.ndarray, layer: tuple[np.ndarray, np.ndarray], queries: np.ndarray,
         entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Search a layer for all queries at once, from their entry nodes; -1 fills free places."""
    nodes, links = layer
    place = np.full(len(vectors), -1)
    place[nodes] = np.arange(len(nodes))
    row = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    found = np.full((len(queries), beam), -1)
    found[:, :entries.shape[1]] = entries[:, :beam]
    np.put_along_axis(seen, found, True, 1)
    score = np.where(found >= 0, np.einsum("qd,qbd->qb", queries, vectors[found]), -np.inf)
    done = found < 0
    while not done.all():
        best = np.where(done, -np.inf, score).argmax(axis=1)
        busy = ~done[row, best]
        done[row, best] = True
        more = np.where(busy[:, None], links[place[found[row, best]]], -1)
        more[np.take_along_axis(seen, more, 1)] = -1
        np.put_along_axis(seen, more, True, 1)
        near = np.where(more >= 0, np.einsum("qd,qbd->qb", queries, vectors[more]), -np.inf)
        found, score = np.append(found, more, axis=1), np.append(score, near, axis=1)
        done = np.append(done, more < 0, axis=1)
        keep = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
        found, score, done = (np.take_along_axis(x, keep, 1) for x in (found, score, done))
    return found, score


def search_graph(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray) -> np.ndarray:
    """The nodes found for each query on the ground layer, in no order; -1 fills free places."""
    if len(queries) > WALKERS:
        return np.concatenate([search_graph(vectors, layers, queries[i:i + WALKERS])
                               for i in range(0, len(queries), WALKERS)])
    entries = np.repeat(layers[-1][0][None, :BEAM], len(queries), axis=0)
    for layer in layers[:0:-1]:
        found, score = walk(vectors, layer, queries, entries, max(16, entries.shape[1]))
        entries = np.take_along_axis(found, np.argsort(-score, axis=1)[:, :16], 1)
    return walk(vectors, layers[0], queries, entries, BEAM)[0]


def usable(vector: str) -> str:
    """SQL: the vector has a value other than 0, and none that is null or not finite."""
    return (f"exists({vector}, x -> x != 0) and not exists({vector}, x -> x is null or isnan(x) "
            f"or abs(x) = double('infinity'))")


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows of ``embeddings`` for each row of ``queries``, both (vec_id, embedding).

    Nearness is the inner product in double precision; ties go to the smaller
    vec_id, and a query's own vec_id is no candidate. Only vectors of one length
    are compared. Rows without vec_id take no part, nor do vectors that are null,
    zero, or hold a null or a value that is not finite. Repeated rows count once.
    Returns query_id, rank, vec_id and score.

    Equal vectors form one node with their ``k + 1`` smallest ids, which is all that a result can hold.
    """
    sized = F.size("embedding").alias("dims")
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (embeddings.select("vec_id", "embedding").where("vec_id is not null").where(usable("embedding"))
             .withColumn("place", F.dense_rank().over(by_vector)).where(F.col("place") <= k + 1)
             .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    nodes = written(nodes.select(sized, "embedding", "ids"), "vector-nodes")
    shards = max(1, math.ceil(nodes.count() / SHARD_VECTORS))

    def index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float32)
        stored = pickle.dumps((vectors, build_graph(vectors), rows["ids"].map(list).tolist()))
        return pd.DataFrame({"dims": [key[0]], "shard": [key[1]], "graph": [stored]})

    graphs = written(nodes.withColumn("shard", F.abs(F.hash("embedding")) % shards).groupBy("dims", "shard")
                     .applyInPandas(index, "dims int, shard int, graph binary"), "vector-graphs")

    asked = (queries.select("vec_id", "embedding").where("vec_id is not null").where(usable("embedding")).distinct()
             .select(F.col("vec_id").alias("query_id"), "embedding", sized))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    asked = (asked.withColumn("block", F.abs(F.hash("query_id")) % blocks)
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def search(key: tuple, rows: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(graph):
            vectors, layers, ids = pickle.loads(graph["graph"].iloc[0])
            wanted = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
            for query, own, near in zip(rows["query_id"], wanted,
                                        search_graph(vectors, layers, wanted.astype(np.float32))):
                near = near[near >= 0]
                scores = vectors[near].astype(np.float64) @ own
                pairs = sorted((-s, i) for s, n in zip(scores.tolist(), near) for i in ids[n] if i != query)
                found += [(query, i, -s) for s, i in pairs[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    placed = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["dims", "shard", "block"]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.groupBy(keys).cogroup(placed.groupBy(keys))
            .applyInPandas(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth vector of a folder."""
    rows = table(spark, data_dir, "embeddings")
    return nearest(rows, rows.where(F.col("vec_id") % QUERY_EVERY == 0))
