"""Exact order statistics (k-th smallest values) without a global sort in one task.

Quintile scores need only a handful of sorted positions per metric. The input is
reduced to distinct values with their counts, so a value held by a third of all
rows is one row. These are range-partitioned in sorted order and written once;
the totals of the partitions then tell which partition holds a wanted position,
and only inside those few partitions are running counts taken. Only the totals
and the selected values reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Hit:
    """Value at a sorted position, with how many values sort strictly below it
    and how many are equal to it."""

    value: object
    below: int
    count: int
    tie_break: object = None


def order_statistics(frame: DataFrame, positions: dict[int, list[int] | Callable[[int], list[int]]], *,
                     num_partitions: int | None = None) -> dict[int, dict[int, Hit]]:
    """Exact values at 0-based sorted ``positions`` of column ``v`` per group ``g``.

    ``frame`` has an integer column ``g`` (the group, e.g. the metric) and an
    orderable, non-null column ``v``. An optional column ``v2`` breaks ties in
    ``v`` (the order becomes ``(v, v2)``). Positions that depend on the size of a
    group are given as a function of it, so that nobody has to count the rows
    before. Returns ``{g: {position: Hit}}``.
    """
    positions = {g: ps for g, ps in positions.items() if ps}
    if not positions:
        return {}
    spark = frame.sparkSession
    ensure_checkpoint_dir(spark)
    keys = ["v", "v2"] if "v2" in frame.columns else ["v"]
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (frame.filter(F.col("g").isin(list(positions)))
              .groupBy("g", *keys).agg(F.count(F.lit(1)).alias("c"))
              .repartitionByRange(parts, "g", *keys)
              .withColumn("part", F.spark_partition_id()).checkpoint(eager=True))

    totals = placed.groupBy("g", "part").agg(F.sum("c").alias("c")).orderBy("g", "part").collect()
    sizes = dict.fromkeys(positions, 0)
    for g, _, size in totals:
        sizes[g] += size
    positions = {g: sorted({int(p) for p in (ps(sizes[g]) if callable(ps) else ps)}) for g, ps in positions.items()}
    wanted, before = [], dict.fromkeys(positions, 0)
    for g, part, size in totals:
        start = before[g]
        inside = [p for p in positions[g] if start <= p < start + size]
        if inside:
            wanted.append((g, part, start, inside))
        before[g] = start + size
    for g, ps in positions.items():
        if ps and (ps[0] < 0 or ps[-1] >= before[g]):
            raise IndexError(f"positions {ps} out of range for {before[g]} values in group {g}")

    chosen = spark.createDataFrame(wanted, "g int, part int, start bigint, wanted array<bigint>")
    earlier = (Window.partitionBy("g", "part").orderBy(*keys)
               .rowsBetween(Window.unboundedPreceding, -1))
    rows = (placed.join(F.broadcast(chosen), ["g", "part"])
            .withColumn("below", F.col("start") + F.coalesce(F.sum("c").over(earlier), F.lit(0)))
            .filter(F.exists("wanted", lambda p: (p >= F.col("below")) & (p < F.col("below") + F.col("c"))))
            .select("g", *keys, "below", "c", "wanted").collect())
    out: dict[int, dict[int, Hit]] = {g: {} for g in positions}
    for row in rows:
        for p in row["wanted"]:
            if row["below"] <= p < row["below"] + row["c"]:
                out[row["g"]][p] = Hit(row["v"], int(row["below"]), int(row["c"]),
                                       row["v2"] if "v2" in keys else None)
    return out


def lexicographic_order_statistics(df: DataFrame, cols: list[str], positions: list[int], *,
                                   num_partitions: int | None = None) -> dict[int, tuple]:
    """Exact key tuples at 0-based ``positions`` of ``df`` sorted by ``cols``.

    Resolves one column at a time: the first column's value at each position,
    then the next column among the rows tied on the first, and so on. A hot
    first-column value (say a gift count shared by a third of all donors) is
    narrowed down by the next column like any other input.
    """
    frame = df.select(F.lit(0).alias("g"), F.col(cols[0]).alias("v"))
    hits = order_statistics(frame, {0: positions}, num_partitions=num_partitions)[0]
    result = {p: (hit.value,) for p, hit in hits.items()}
    if len(cols) == 1:
        return result
    # Group positions by the first-column value they fall on, then resolve the
    # remaining columns among the rows tied on that value, all groups at once.
    by_value: dict[object, list[int]] = {}
    for p, hit in hits.items():
        by_value.setdefault(hit.value, []).append(p)
    values = list(by_value)
    if len(cols) > 2:
        tails = {}
        for value in values:
            below = hits[by_value[value][0]].below
            local = lexicographic_order_statistics(
                df.filter(F.col(cols[0]) == F.lit(value)).drop(cols[0]), cols[1:],
                [p - below for p in by_value[value]], num_partitions=num_partitions)
            for p in by_value[value]:
                tails[p] = local[p - below]
        return {p: result[p] + tails[p] for p in positions}
    parts = [df.filter(F.col(cols[0]) == F.lit(value))
             .select(F.lit(i).alias("g"), F.col(cols[1]).alias("v"))
             for i, value in enumerate(values)]
    frame2 = parts[0]
    for part in parts[1:]:
        frame2 = frame2.unionByName(part)
    first = {i: hits[by_value[value][0]] for i, value in enumerate(values)}
    pos2 = {i: [p - first[i].below for p in by_value[value]] for i, value in enumerate(values)}
    hits2 = order_statistics(frame2, pos2, num_partitions=num_partitions)
    out = {}
    for i, value in enumerate(values):
        for p in by_value[value]:
            out[p] = (value, hits2[i][p - first[i].below].value)
    return {p: out[p] for p in positions}
