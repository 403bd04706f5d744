"""Group items that are linked directly or through others, without listing all pairs.

Candidates come as postings: rows of (key, id), where similar items share a key.
A key can hold a third of all items, so its pairs are never written out. First
each item is compared with one chosen item of its key. What that links is one
group, inside which no further pair matters; only then are the pairs of a key
compared that still lie in different groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import written


def connected_groups(edges: DataFrame) -> DataFrame:
    """The group of each id in ``edges`` (a, b): one row per id, with any id of its group as ``root``.

    In each round every id moves to its neighbour of lowest random rank, if that
    is lower than its own, and the edges are drawn between the new places. Long
    chains shrink by a constant factor a round, and stars vanish in two.
    """
    edges = written(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .distinct(), "group-edges")
    places = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        moves = written(
            edges.union(edges.select("b", "a")).groupBy("a")
            .agg(F.min(F.struct(F.xxhash64("b", F.lit(turn)).alias("rank"), F.col("b").alias("id"))).alias("lowest"))
            .select(F.col("a").alias("place"),
                    F.when(F.col("lowest.rank") < F.xxhash64("a", F.lit(turn)), F.col("lowest.id"))
                    .otherwise(F.col("a")).alias("next")), "group-moves")
        places = (places.join(moves, places["root"] == moves["place"], "left")
                  .select("id", F.coalesce("next", "root").alias("root")))
        edges = written(
            edges.join(moves.toDF("a", "next_a"), "a").join(moves.toDF("b", "next_b"), "b")
            .where("next_a != next_b")
            .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b")).distinct(),
            "group-edges")
    return written(places, "group-places")


def linked_groups(postings: DataFrame, possible: Callable[[str, str], Column],
                  verified: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Group the ids of ``postings`` (key, id, weight, and columns for ``possible``).

    ``possible`` is a cheap condition on the columns of two postings, named by
    their prefixes; it must hold for one shared key of every linked pair.
    ``verified`` keeps the linked ones of a table of pairs (a, b). In each key,
    all are first compared with the id of largest weight. Returns id and root
    for every id that has a link.
    """
    extra = ["weight", *[c for c in postings.columns if c not in ("key", "id", "weight")]]
    hubs = (postings.groupBy("key").agg(F.max(F.struct("weight", "id", *extra[1:])).alias("hub"), F.count("*").alias("n"))
            .where("n > 1").select("key", F.col("hub.id").alias("hub_id"),
                                   *[F.col(f"hub.{c}").alias(f"hub_{c}") for c in extra]))
    shared = written(postings.join(hubs, "key"), "shared-keys")
    first = written(verified(
        shared.where(F.col("id") != F.col("hub_id"))
        .where(possible("", "hub_")).select(F.col("hub_id").alias("a"), F.col("id").alias("b")).distinct()), "links")
    groups = connected_groups(first)

    placed = (shared.drop("hub_id", *[f"hub_{c}" for c in extra])
              .join(groups, "id", "left").withColumn("root", F.coalesce("root", "id")))
    split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    placed = written(placed.join(split.select("key"), "key", "left_semi"), "split-keys")
    left = placed.select("key", *[F.col(c).alias(f"a_{c}") for c in ["id", "root", *extra]])
    right = placed.select("key", *[F.col(c).alias(f"b_{c}") for c in ["id", "root", *extra]])
    crossing = (left.join(right, "key").where("a_root < b_root").where(possible("a_", "b_"))
                .select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct())
    return connected_groups(first.union(verified(crossing)))
