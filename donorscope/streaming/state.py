"""Batch-keyed output folders for streaming sinks.

Every micro-batch writes its outputs under ``<root>/batch=<id>``, and reads the
state it builds on only from batches with a smaller id. When Spark replays a
batch after a failure (``foreachBatch`` is at-least-once), the replay reads the
same inputs; folders the first attempt committed are kept as they are and only
uncommitted ones are written, so the end state is as if the batch ran once. Progress itself lives in the streaming checkpoint.

Two kinds of sink sit on this layout:

* :class:`Snapshots` - a keyed table whose batch ``n`` folder is the whole
  table after batch ``n`` (copy-on-write upsert). Older versions written in the
  same run are removed once a newer one is committed, keeping the latest two.
* :class:`BatchLog` - an append-only table; batch ``n`` holds the rows that
  batch added, and the table is the union of all committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sources.sinks import filesystem

PREFIX = "batch="


class BatchFolders:
    """The ``batch=<id>`` folders of one sink."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._written: list[int] = []

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{PREFIX}{batch_id}"

    @property
    def every_path(self) -> str:
        """A pattern for the folders of all batches, for a stream that reads them."""
        return f"{self.root}/{PREFIX}*"

    def batches(self, spark: SparkSession, before: int | None = None) -> list[int]:
        """Ids of the committed batch folders, below ``before`` if given."""
        fs, root = filesystem(spark, self.root)
        if not fs.exists(root):
            return []
        jvm = spark.sparkContext._jvm
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith(PREFIX):
                continue
            if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                continue
            batch_id = int(name[len(PREFIX):])
            if before is None or batch_id < before:
                ids.append(batch_id)
        return sorted(ids)

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        fs, path = filesystem(spark, f"{self.path(batch_id)}/_SUCCESS")
        return fs.exists(path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write batch ``batch_id``'s rows. A replayed batch whose folder is
        already committed is skipped: the replay would write the same rows.
        Only an uncommitted attempt is replaced."""
        if self.is_committed(df.sparkSession, batch_id):
            return
        df.write.mode("overwrite").parquet(self.path(batch_id))
        self._written.append(batch_id)

    @staticmethod
    def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
        return spark.createDataFrame([], schema)


class Snapshots(BatchFolders):
    """A keyed table rewritten as a whole by each batch."""

    def read(self, spark: SparkSession, schema: T.StructType | None = None,
             before: int | None = None) -> DataFrame:
        """The table as of the latest committed batch below ``before``; without a
        schema the written one is used (there must be a committed batch)."""
        ids = self.batches(spark, before)
        if not ids:
            if schema is None:
                raise FileNotFoundError(f"no committed batch under {self.root}")
            return self._empty(spark, schema)
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.path(ids[-1]))

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        self._drop_old_versions(df.sparkSession, batch_id)

    def _drop_old_versions(self, spark: SparkSession, batch_id: int) -> None:
        """Remove versions this object wrote, except the one before ``batch_id``
        (a replay of ``batch_id`` rebuilds from it)."""
        kept = self.batches(spark, batch_id)
        previous = kept[-1] if kept else None
        fs, _ = filesystem(spark, self.root)
        jvm = spark.sparkContext._jvm
        for old in [b for b in self._written if b < batch_id and b != previous]:
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.path(old)), True)
            self._written.remove(old)


class BatchLog(BatchFolders):
    """An append-only table: each batch adds its own folder."""

    def read(self, spark: SparkSession, schema: T.StructType, before: int | None = None) -> DataFrame:
        """All rows added by committed batches below ``before``."""
        ids = self.batches(spark, before)
        if not ids:
            return self._empty(spark, schema)
        return spark.read.schema(schema).parquet(*[self.path(i) for i in ids])
