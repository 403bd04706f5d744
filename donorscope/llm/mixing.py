"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words. Its documents are expected to appear
target / size times each. In shuffled order, the running sum of these
expectations, shifted by one random offset, emits a document once for every
whole number it passes. A source with few or very long documents can miss its
target with one offset and meet it with another, so several are drawn and the
nearest is used.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import global_row_number
from .storage import ROW_ID, table, whole_rows, with_row_id

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
#: Offsets that are drawn for each source.
OFFSETS = 64


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Add the target of each source, given one row per source with source_size.

    The words of all sources are shared by weight; sources in code point order,
    null last, take the weights in turn. No target exceeds ``most`` times its
    source's size: in order of size per weight, sources are held at that bound
    until what is left fits the rest.
    """
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "position")
    held_before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    still_open = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    fits = F.col("room") > F.col("level") * F.col("weight")
    return (totals
            .withColumn("position", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               ((F.col("position") - 1) % len(weights) + 1).cast("int")))
            .withColumn("room", most * F.col("source_size"))
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("room").over(held_before), F.lit(0)))
                        / F.sum("weight").over(still_open))
            .withColumn("open_level", F.max(F.when(fits, F.col("level"))).over(everything))
            .withColumn("target", F.when(fits, F.col("open_level") * F.col("weight"))
                        .otherwise(F.col("room")).cast("double"))
            .drop("position", "weight", "room", "level", "open_level"))


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Decide how often each row of a stored table (doc_id, text, source) enters the mix.

    Returns doc_id, size (words), source_size, target, taken (size times
    copies), copies and row_id. Null and empty texts have size 0; from a source
    without words nothing is taken. A null source is a source of its own.
    Repeated rows count one by one. The same table and seed give the same mix.
    """
    sized = with_row_id(docs.select("doc_id", "source", "text")).select(
        "doc_id", "source", ROW_ID,
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    ranked = global_row_number(
        sized, [F.col("source").asc_nulls_last(), F.xxhash64("doc_id"), "doc_id", ROW_ID], "place")
    targets = source_targets(ranked.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("place").alias("first_place")))

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    place = F.col("place") - F.col("first_place")

    def copies(offset: Column) -> Column:
        return F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset)

    draw = random.Random(seed)
    offsets = [draw.random() for _ in range(OFFSETS)]
    joined = ranked.withColumnRenamed("source", "own_source").join(
        targets, F.col("own_source").eqNullSafe(F.col("source"))).drop("own_source")
    misses = joined.groupBy("source").agg(*[
        F.abs(F.sum(F.col("size") * copies(F.lit(u))) - F.max("target")).alias(f"miss_{i}")
        for i, u in enumerate(offsets)])
    nearest = misses.select(
        F.col("source").alias("drawn_for"),
        F.array_min(F.array(*[F.struct(F.col(f"miss_{i}").alias("miss"), F.lit(u).alias("offset"))
                              for i, u in enumerate(offsets)]))["offset"].alias("offset"))
    return (joined.join(nearest, F.col("source").eqNullSafe(F.col("drawn_for")))
            .withColumn("copies", copies(F.col("offset")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies", ROW_ID))


def repeat_to_target(docs: DataFrame) -> DataFrame:
    """The rows of a stored table, each as often as the mix takes it."""
    chosen = mix(docs).where("copies > 0").select(ROW_ID, "copies")
    return (whole_rows(docs).join(chosen, ROW_ID)
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents of a folder."""
    return mix(table(spark, data_dir, "documents"))
