"""Exact global row numbers without sending all rows to one task.

``row_number()`` over a window with no partition moves every row into a single
task. Here rows are range-partitioned on the full sort key (which is unique, so
even a key prefix shared by a third of the rows is spread over many
partitions), sorted within each partition, and materialized once with a
reliable ``checkpoint()`` so the sampled range bounds cannot change between the
two passes. Partition sizes give each partition's offset; a row's number is its
offset plus its position inside the partition, read from
``monotonically_increasing_id()`` (partition index in the upper bits, position
in the lower 33). No window, no second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order_cols: list[str | Column], rank_col: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n following ``order_cols`` ascending.

    The order must be total (end the key with a unique column) for the result
    to be deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order_cols)
              .sortWithinPartitions(*order_cols)
              .checkpoint(eager=True))
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    sizes = dict(tagged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0)]),
                          F.col("_pid") + 1)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.withColumn(rank_col, offset + local + 1)
            .drop("_pid", "_mid"))
