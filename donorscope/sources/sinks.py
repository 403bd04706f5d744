"""Table writers, and outputs that each run replaces as a whole.

A published output is a folder of versions. A run writes its tables into a new
version and marks it complete at the end; readers take the latest complete one.
So a failed run changes nothing, tables of one run appear together, and a table
that someone is still reading stays where it is.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

COMPLETE = "_COMPLETE"
VERSION = "version-"
#: Versions that this process published, by folder; only these does it remove.
_published: dict[str, list[str]] = defaultdict(list)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and ``path`` as a Hadoop path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table, so later steps read the
    durable copy instead of recomputing the lineage."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The folder of the latest complete version, or None before the first."""
    fs, root = filesystem(spark, folder)
    if not fs.exists(root):
        return None
    names = sorted((status.getPath().getName() for status in fs.listStatus(root)
                    if status.getPath().getName().startswith(VERSION)), reverse=True)
    for name in names:
        if fs.exists(filesystem(spark, f"{folder}/{name}/{COMPLETE}")[1]):
            return f"{folder}/{name}"
    return None


class Version:
    """A new version of an output folder; use it in a ``with`` block, at whose end it is published."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        latest = latest_version(spark, self.folder)
        # Later versions sort later, also where the clocks of two machines differ.
        number = max(time.time_ns(), int(latest.rsplit("-", 2)[1]) + 1 if latest else 0)
        self.path = f"{self.folder}/{VERSION}{number:020d}-{uuid.uuid4().hex[:8]}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one of the version's tables and return it."""
        return write_and_read_back(df, f"{self.path}/{name}")

    def __enter__(self) -> Version:
        return self

    def __exit__(self, error, *_) -> None:
        if error is not None:
            return
        fs, mark = filesystem(self.spark, f"{self.path}/{COMPLETE}")
        fs.create(mark).close()
        own = _published[self.folder]
        own.append(self.path)
        # Tables of the version before may still be read.
        for old in own[:-2]:
            fs.delete(filesystem(self.spark, old)[1], True)
        del own[:-2]


def publish(df: DataFrame, folder: str, name: str = "table") -> DataFrame:
    """Make ``df`` the latest version of ``folder`` and return the written table."""
    with Version(df.sparkSession, folder) as version:
        return version.write(name, df)


def published(spark: SparkSession, folder: str, name: str = "table") -> DataFrame | None:
    """A table of the latest version of ``folder``, or None before the first."""
    latest = latest_version(spark, folder.rstrip("/"))
    return spark.read.parquet(f"{latest}/{name}") if latest else None
