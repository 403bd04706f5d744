"""Reading tables and writing intermediate results to shared storage."""

from __future__ import annotations

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder

ROW_ID = "row_id"
#: The lower bits of a row id hold the place in the file, the others a hash of its name.
PLACE_BITS = 26
#: So many hashes are tried to tell all files apart.
HASHES = 1_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was running,
    and later steps read just the columns they need.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def row_id(df: DataFrame) -> Column:
    """A number for each row of a table stored as Parquet, so that repeated rows can be told apart.

    It holds a hash of the file's name and the row's place in the file. So it stays the same however
    Spark splits the files over tasks, and rows can be read again by it at any time. The hash is chosen
    so that no two files of the table share one.
    """
    # Without a host, these names have three slashes and those of the rows one.
    names = [name.replace(":///", ":/", 1) for name in df.inputFiles()]
    for salt in map(str, range(HASHES)):
        if len({xxhash.xxh64_intdigest(name + salt, 42) >> PLACE_BITS for name in names}) == len(names):
            break
    else:
        raise ValueError(f"too many files to number their rows: {len(names)}")
    place = F.col("_metadata.row_index")
    fits = F.when(place < 1 << PLACE_BITS, place).otherwise(
        F.raise_error(F.concat(F.lit("too many rows in "), "_metadata.file_path")).cast("long"))
    file = F.xxhash64(F.concat("_metadata.file_path", F.lit(salt)))
    return F.shiftleft(F.shiftrightunsigned(file, PLACE_BITS), PLACE_BITS).bitwiseOR(fits)


def with_row_id(df: DataFrame) -> DataFrame:
    """The rows of a stored table with ``row_id``, which replaces a column of that name."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() != ROW_ID], row_id(df).alias(ROW_ID))


def whole_rows(df: DataFrame) -> DataFrame:
    """The rows of a stored table as one column ``row``, with ``row_id`` beside it.

    Whatever the table's columns are called, they clash with nothing before ``row.*`` is selected.
    """
    return df.select(F.struct("*").alias("row"), row_id(df).alias(ROW_ID))
