"""Land gift lines in posting order, so that a stream meets them in that order.

A file stream takes the oldest file first. The lines of a table can lie in its
files in any order, so they are cut into slices of posting time, and each slice
is written after the one before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.current import POSTED
from ..session import run_folder
from ..sources.sinks import filesystem
from ..sources.tables import GIFTS_SCHEMA, read_gifts
from .state import BatchLog

LINES_PER_FILE = 1_000_000
#: A slice holds so many times the lines landed before it.
GROWTH = 3


def land_growing_slices(lines: DataFrame, landed: BatchLog, first: int = LINES_PER_FILE) -> Iterator[int]:
    """Add the lines posted after the last landed one to ``landed``, slice by slice; yields after each.

    The first slice has about ``first`` lines, each later one GROWTH times the lines before it. So a
    stream that takes one slice at a time, and goes over its whole state each time, does work in
    proportion to all lines. The slice landed last is yielded again at first, as a stopped run may
    not have taken it. Lines posted at the same moment land together.
    """
    spark = lines.sparkSession
    lines = lines.select(*GIFTS_SCHEMA.names)
    done = landed.batches(spark)
    before = 0
    if done:
        yield done[-1]
        before, last = landed.read(spark, GIFTS_SCHEMA).agg(F.count("*"), F.max(F.unix_micros(POSTED))).first()
        if last is not None:
            lines = lines.where(F.col(POSTED) > F.timestamp_micros(F.lit(last)))
    size = lines.count()
    if done and not size:
        return
    ends = [max(first, GROWTH * before)]
    while ends[-1] < size:
        ends.append(ends[-1] + GROWTH * (before + ends[-1]))
    cuts = lines.select(F.unix_micros(POSTED).cast("double").alias("moment")).approxQuantile(
        "moment", [end / size for end in ends[:-1]], 0.1 * ends[0] / size) if len(ends) > 1 else []
    for number, end in enumerate([*cuts, None], done[-1] + 1 if done else 0):
        part = lines
        if end is not None:
            upto = F.col(POSTED) <= F.timestamp_micros(F.lit(int(end)))
            part = lines.where(upto | F.col(POSTED).isNull())
            lines = lines.where(~upto)
        landed.write(part, number)
        yield number


def land_in_posting_order(lines: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE) -> None:
    """Add the lines posted after the last landed one to ``folder``, about ``lines_per_file`` to a file.

    Lines posted at the same moment land together, so a run that stopped halfway
    can be repeated: it goes on after the last complete file.
    """
    spark = lines.sparkSession
    lines = lines.select(*GIFTS_SCHEMA.names)
    fs, path = filesystem(spark, folder)
    last = read_gifts(spark, folder).agg(F.max(POSTED)).first()[0] if fs.exists(path) else None
    if last is not None:
        lines = lines.where(F.col(POSTED) > F.lit(last))
    size = lines.count()
    if not size and last is not None:
        return
    files = max(1, math.ceil(size / lines_per_file))
    if files == 1:
        lines.coalesce(1).write.mode("append").parquet(folder)
        return
    moment = F.unix_micros(POSTED).cast("double")
    cuts = lines.select(moment.alias("moment")).approxQuantile("moment", [i / files for i in range(1, files)], 0.1 / files)
    slices = run_folder(spark, "posting-slices")
    (lines.withColumn("slice", F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < moment)))
     .repartition("slice").write.partitionBy("slice").parquet(slices))
    staged = spark.read.schema(T.StructType([*GIFTS_SCHEMA, T.StructField("slice", T.IntegerType())])).parquet(slices)
    for number in range(files):
        part = staged.where(F.col("slice") == number).drop("slice")
        if not part.isEmpty():
            part.coalesce(1).write.mode("append").parquet(folder)
