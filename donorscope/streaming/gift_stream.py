"""Structured Streaming jobs over the stream of gift lines.

Gift lines arrive in ENTERED_AT order, in micro-batches of any size. Each job
is a ``foreachBatch`` handler: it turns one batch into upserts or appends on
its output tables (see :mod:`.state`), reading only state committed by earlier
batches, so a replayed batch changes nothing and a restart resumes from the
streaming checkpoint. Every job's final tables equal the matching batch job
over all lines, whatever the batch sizes.

Per batch, the work is proportional to the batch plus one pass over the state
it upserts into; all of it is DataFrame code (hash aggregates keyed by
GIFT_ID or CONSTITUENT_ID, anti/semi joins), nothing is collected but one row
of batch bounds.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import DEFAULT_AS_OF, as_of_value
from ..functions.gifts import lag_days
from ..operators.current import GIFT_KEY, POSTED, current_gifts
from ..plans import rfm, validation
from ..plans.gifts import summarize_current
from ..sources.tables import GIFTS_SCHEMA, KEY
from .state import BatchLog, Snapshots, filesystem

log = logging.getLogger(__name__)

DATE = "GIFT_DATE"
AMOUNT = "GIFT_AMOUNT"
SECONDS_PER_DAY = 86400
LATE_DAYS = 30
LARGE_GIFT = 10000


def gift_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Gift lines landing as Parquet files under the folder ``path``, as a stream.

    ``files_per_batch`` caps the files per micro-batch; files are taken oldest
    first, which keeps the stream in posting order when each landed file holds
    later lines than the one before. A single-file table is streamed as the
    one file of its folder.
    """
    reader = spark.readStream.schema(GIFTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, hadoop_path = filesystem(spark, path)
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        reader = reader.option("pathGlobFilter", hadoop_path.getName())
        path = hadoop_path.getParent().toString()
    return reader.parquet(path)


def combine_current(rows: DataFrame) -> DataFrame:
    """Merge current-gift rows of several batches: the latest-entered row of each
    gift wins and ``n_lines`` (when present) adds up."""
    keep = [c for c in rows.columns if c not in (GIFT_KEY, POSTED, "n_lines")]
    aggs = [F.max_by(F.col(c), F.col(POSTED)).alias(c) for c in keep]
    aggs.append(F.max(POSTED).alias(POSTED))
    if "n_lines" in rows.columns:
        aggs.append(F.sum("n_lines").alias("n_lines"))
    return rows.groupBy(GIFT_KEY).agg(*aggs).select(*rows.columns)


def upserted_gifts(previous: DataFrame, lines: DataFrame, watched: str) -> DataFrame:
    """The current gifts after one more batch of lines, with what the batch changed.

    ``changed`` marks the gifts that the batch holds lines of, and ``before`` is their value of
    the column ``watched`` up to then. So old gifts and new lines are shuffled once, and what the
    batch touches is read from the result.
    """
    both = previous.withColumn("changed", F.lit(False)).unionByName(
        lines.select(*previous.columns).withColumn("changed", F.lit(True)))
    keep = [c for c in previous.columns if c not in (GIFT_KEY, POSTED)]
    return both.groupBy(GIFT_KEY).agg(
        *[F.max_by(F.col(c), F.col(POSTED)).alias(c) for c in keep], F.max(POSTED).alias(POSTED),
        F.max("changed").alias("changed"), F.max(F.when(~F.col("changed"), F.col(watched))).alias("before"))


def touched_values(gifts: DataFrame, watched: str) -> DataFrame:
    """The values of ``watched`` that the changed gifts of ``upserted_gifts`` have or had."""
    return (gifts.where("changed").select(F.explode(F.array(watched, "before")).alias(watched))
            .where(F.col(watched).isNotNull()).distinct())


def day_end_plus(date_col: str, days: int):
    """Midnight UTC ``days`` days after the midnight that ends ``date_col``."""
    return F.timestamp_seconds((F.unix_date(F.col(date_col)).cast("long") + 1 + days) * SECONDS_PER_DAY)


def is_late(days: int = LATE_DAYS):
    """Posted more than ``days`` days after the gift day ended, or undated."""
    return F.col(DATE).isNull() | (F.col(POSTED) > day_end_plus(DATE, days))


class GiftStreamJob:
    """One streaming job: its output folder, its batch handler and its result."""

    name = "gift_stream"

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/_checkpoint"

    def process(self, lines: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def result(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError

    def handle(self, lines: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` function.

        The batch is not cached: it can hold most of a table, and reading it again costs less.
        """
        self.process(lines, batch_id)

    def start(self, stream: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        writer = (stream.writeStream.foreachBatch(self.handle)
                  .option("checkpointLocation", self.checkpoint))
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def take_available(self, stream: DataFrame) -> None:
        """Process everything available now."""
        query = self.start(stream, available_now=True)
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"{self.name} stream failed: {error}")

    def run_available(self, stream: DataFrame) -> DataFrame:
        """Process everything available now, then return the result table."""
        self.take_available(stream)
        return self.result(stream.sparkSession)


class CurrentGiftStream(GiftStreamJob):
    """The current gift table: one row per GIFT_ID, latest-entered line, raw line count."""

    name = "gift_stream_current"

    def __init__(self, folder: str):
        super().__init__(folder)
        self.current = Snapshots(f"{self.folder}/current")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        part = current_gifts(lines, with_line_count=True)
        previous = self.current.read(lines.sparkSession, part.schema, before=batch_id)
        self.current.write(combine_current(previous.unionByName(part)), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.current.read(spark, _current_schema(with_line_count=True))


def _current_schema(columns: list[str] | None = None, with_line_count: bool = False) -> T.StructType:
    fields = [f for f in GIFTS_SCHEMA.fields
              if columns is None or f.name in columns or f.name in (GIFT_KEY, POSTED)]
    if with_line_count:
        fields.append(T.StructField("n_lines", T.LongType()))
    return T.StructType(fields)


SUMMARY_COLUMNS = [KEY, DATE, AMOUNT]
SUMMARY_SCHEMA = T.StructType([
    T.StructField(KEY, T.LongType()),
    T.StructField("TOTAL_GIFTS", T.LongType()),
    T.StructField("MOST_RECENT_GIFT", T.DateType()),
    T.StructField("FIRST_GIFT", T.DateType()),
    T.StructField("TOTAL_GIFT_AMOUNT", T.DecimalType(28, 2)),
])


class GiftSummaryStream(GiftStreamJob):
    """The per-constituent gift summary, upserted for the constituents each batch touches.

    State is the current gift table (key, constituent, date, amount). A
    correction can lower an amount, move a date or move a gift to another
    constituent, so the touched constituents are those of the batch's lines
    and the previous owners of the gifts they replace; only their summary rows
    are recomputed from the current gifts.
    """

    name = "gift_stream_summary"

    def __init__(self, folder: str):
        super().__init__(folder)
        self.current = Snapshots(f"{self.folder}/current")
        self.summary = Snapshots(f"{self.folder}/summary")

    def update(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the summary for one batch; returns the new summary (as written)."""
        spark = lines.sparkSession
        previous = self.current.read(spark, _current_schema(SUMMARY_COLUMNS), before=batch_id)
        current = upserted_gifts(previous, lines, KEY)
        self.current.write(current, batch_id)
        current = self.current.read(spark, current.schema)

        touched = touched_values(current, KEY).persist()
        try:
            fresh = summarize_current(current.join(touched, KEY, "left_semi"))
            kept = (self.summary.read(spark, SUMMARY_SCHEMA, before=batch_id)
                    .join(touched, KEY, "left_anti"))
            self.summary.write(kept.unionByName(fresh.select(*SUMMARY_SCHEMA.names)), batch_id)
        finally:
            touched.unpersist()
        return self.summary.read(spark, SUMMARY_SCHEMA)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        self.update(lines, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.summary.read(spark, SUMMARY_SCHEMA)


QUARANTINE_SCHEMA = T.StructType([*GIFTS_SCHEMA.fields, T.StructField("lag_days", T.IntegerType())])
DAILY_SCHEMA = T.StructType([
    T.StructField(DATE, T.DateType()),
    T.StructField("gifts", T.LongType()),
    T.StructField("amount", T.DecimalType(28, 2)),
    T.StructField("donors", T.LongType()),
])
WATERMARK_SCHEMA = T.StructType([T.StructField("watermark", T.TimestampType())])


class DailyTotalsStream(GiftStreamJob):
    """Totals per gift date over on-time lines; late lines go to a quarantine table.

    A day closes when the stream has passed the midnight that ends it plus the
    allowed lateness: no line posted later can count for it. Each day is
    appended to the ``closed`` log once, when it closes. The ``daily`` table
    holds the totals of every day, open ones included, upserted for the days a
    batch touches (including a day a corrected gift moves away from).
    """

    name = "gift_stream_daily_totals"

    def __init__(self, folder: str, late_days: int = LATE_DAYS):
        super().__init__(folder)
        self.late_days = late_days
        self.ontime = Snapshots(f"{self.folder}/ontime_current")
        self.daily = Snapshots(f"{self.folder}/daily")
        self.watermark = Snapshots(f"{self.folder}/watermark")
        self.closed = BatchLog(f"{self.folder}/closed")
        self.quarantine = BatchLog(f"{self.folder}/late_quarantine")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        late = is_late(self.late_days)
        self._quarantine(lines.filter(late), batch_id)

        previous = self.ontime.read(spark, _current_schema(SUMMARY_COLUMNS), before=batch_id)
        current = upserted_gifts(previous, lines.filter(~late), DATE)
        self.ontime.write(current, batch_id)
        current = self.ontime.read(spark, current.schema)

        touched = touched_values(current, DATE).persist()
        try:
            fresh = (current.join(F.broadcast(touched), DATE, "left_semi").groupBy(DATE).agg(
                F.count(F.lit(1)).alias("gifts"),
                F.sum(AMOUNT).cast("decimal(28,2)").alias("amount"),
                F.countDistinct(KEY).alias("donors")))
            kept = self.daily.read(spark, DAILY_SCHEMA, before=batch_id).join(F.broadcast(touched), DATE, "left_anti")
            self.daily.write(kept.unionByName(fresh), batch_id)
        finally:
            touched.unpersist()
        daily = self.daily.read(spark, DAILY_SCHEMA)

        # Every line so far is in one of the two tables, or an earlier one of a gift that is.
        watermark = (current.select(POSTED).unionByName(self.late_lines(spark).select(POSTED))
                     .agg(F.max(POSTED)).first()[0])
        self.watermark.write(spark.createDataFrame([(watermark,)], WATERMARK_SCHEMA), batch_id)

        emitted = self.closed.read(spark, DAILY_SCHEMA, before=batch_id).select(DATE)
        closing = (daily.filter(F.lit(watermark).cast("timestamp") > day_end_plus(DATE, self.late_days))
                   .join(emitted, DATE, "left_anti")
                   .select(*DAILY_SCHEMA.names))
        self.closed.write(closing, batch_id)

    def _quarantine(self, late: DataFrame, batch_id: int) -> None:
        spark = late.sparkSession
        lines = late.dropDuplicates([GIFT_KEY, POSTED]).withColumn("lag_days", lag_days())
        seen = self.quarantine.read(spark, QUARANTINE_SCHEMA, before=batch_id).select(GIFT_KEY, POSTED)
        self.quarantine.write(lines.join(seen, [GIFT_KEY, POSTED], "left_anti")
                              .select(*QUARANTINE_SCHEMA.names), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.daily.read(spark, DAILY_SCHEMA)

    def closed_days(self, spark: SparkSession) -> DataFrame:
        return self.closed.read(spark, DAILY_SCHEMA)

    def late_lines(self, spark: SparkSession) -> DataFrame:
        return self.quarantine.read(spark, QUARANTINE_SCHEMA)


class FirstLineOnce(GiftStreamJob):
    """Emit, once per key, the earliest-posted qualifying line of that key."""

    key = KEY
    columns: list[str] = []

    def __init__(self, folder: str):
        super().__init__(folder)
        self.emitted = BatchLog(f"{self.folder}/emitted")

    def qualifying(self, lines: DataFrame) -> DataFrame:
        return lines.filter(F.col(self.key).isNotNull())

    def schema(self) -> T.StructType:
        return T.StructType([GIFTS_SCHEMA[c] for c in self.columns])

    def process(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        others = [c for c in self.columns if c not in (self.key, POSTED, GIFT_KEY)]
        order = [POSTED, GIFT_KEY] if self.key != GIFT_KEY else [POSTED]
        firsts = (self.qualifying(lines).groupBy(self.key)
                  .agg(F.min(F.struct(*order, *others)).alias("_first"))
                  .select(self.key, "_first.*"))
        seen = self.emitted.read(spark, self.schema(), before=batch_id).select(self.key)
        self.emitted.write(firsts.join(seen, self.key, "left_anti").select(*self.columns), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.emitted.read(spark, self.schema())


class NewDonorStream(FirstLineOnce):
    """Each constituent's first posted line (smallest ENTERED_AT, then GIFT_ID), once."""

    name = "new_donor_stream"
    key = KEY
    columns = [KEY, GIFT_KEY, DATE, AMOUNT, POSTED]


class LargeGiftAlerts(FirstLineOnce):
    """One alert per gift with a line of at least ``threshold``: its earliest such line."""

    name = "large_gift_alerts"
    key = GIFT_KEY
    columns = [GIFT_KEY, KEY, DATE, AMOUNT, POSTED]

    def __init__(self, folder: str, threshold: int = LARGE_GIFT):
        super().__init__(folder)
        self.threshold = threshold

    def qualifying(self, lines: DataFrame) -> DataFrame:
        return lines.filter(F.col(AMOUNT) >= F.lit(self.threshold).cast("decimal(18,2)"))


SEEN_SCHEMA = T.StructType([GIFTS_SCHEMA[GIFT_KEY], GIFTS_SCHEMA[POSTED]])
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("lines", T.LongType()),
    T.StructField("amount", T.DecimalType(28, 2)),
])


class HourlyPostingCounts(GiftStreamJob):
    """Distinct lines and their amount per UTC hour of ENTERED_AT.

    Copies share ENTERED_AT, so a copy arriving in a later batch can only match
    lines posted no earlier than that batch's first line: the check against
    lines already counted reads only that slice (Parquet min/max statistics
    skip older files). Each batch appends its per-hour partial counts; the
    table is their sum.
    """

    name = "hourly_posting_counts"

    def __init__(self, folder: str):
        super().__init__(folder)
        self.seen = BatchLog(f"{self.folder}/seen_lines")
        self.partials = BatchLog(f"{self.folder}/hourly_partials")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        first = lines.agg(F.min(POSTED)).first()[0]
        if first is None:
            return
        distinct = lines.select(GIFT_KEY, POSTED, AMOUNT).dropDuplicates([GIFT_KEY, POSTED])
        seen = (self.seen.read(spark, SEEN_SCHEMA, before=batch_id)
                .filter(F.col(POSTED) >= F.lit(first)))
        new = distinct.join(seen, [GIFT_KEY, POSTED], "left_anti").persist()
        try:
            self.seen.write(new.select(GIFT_KEY, POSTED), batch_id)
            self.partials.write(self._per_hour(new), batch_id)
        finally:
            new.unpersist()

    @staticmethod
    def _per_hour(new: DataFrame) -> DataFrame:
        window = F.window(F.col(POSTED), "1 hour")
        return (new.groupBy(window.alias("w")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(AMOUNT).cast("decimal(28,2)").alias("amount"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "lines", "amount"))

    def result(self, spark: SparkSession) -> DataFrame:
        return (self.partials.read(spark, HOURLY_SCHEMA)
                .groupBy("window_start", "window_end")
                .agg(F.sum("lines").alias("lines"),
                     F.sum("amount").cast("decimal(28,2)").alias("amount")))


PROBLEM_SCHEMA = T.StructType([
    GIFTS_SCHEMA[GIFT_KEY], GIFTS_SCHEMA[POSTED],
    T.StructField("problem", T.StringType()),
    T.StructField("copies", T.LongType()),
])
CLEAN_SCHEMA = T.StructType([*GIFTS_SCHEMA.fields, T.StructField("copies", T.LongType())])


class GiftStreamValidation(GiftStreamJob):
    """Check each batch's lines against the constituent table: clean lines go to
    the stream's output, problem lines to quarantine with their problems.

    Copies of a line may straddle batches; each batch appends its own copy
    counts and the quarantine view adds them up per line and problem.
    """

    name = "gift_stream_validation"

    def __init__(self, folder: str, constituents: DataFrame, as_of=DEFAULT_AS_OF):
        super().__init__(folder)
        self.constituents = constituents.select(KEY)
        self.as_of = as_of_value(as_of)
        self.quarantine = BatchLog(f"{self.folder}/quarantine")
        self.clean = BatchLog(f"{self.folder}/clean")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        checked = validation.gift_line_problems(lines, self.constituents, self.as_of).persist()
        try:
            problems = validation.problem_list(checked, [GIFT_KEY, POSTED], with_value=False,
                                               extra=["copies"])
            self.quarantine.write(problems, batch_id)
            self.clean.write(validation.clean_rows(checked).select(*CLEAN_SCHEMA.names), batch_id)
        finally:
            checked.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        return (self.quarantine.read(spark, PROBLEM_SCHEMA)
                .groupBy(GIFT_KEY, POSTED, "problem").agg(F.sum("copies").alias("copies")))

    def clean_lines(self, spark: SparkSession) -> DataFrame:
        """Each clean line once, with its copies added up over the batches.

        Copies are equal in every column, so grouping on all of them is exact
        and stays a hash aggregate.
        """
        return (self.clean.read(spark, CLEAN_SCHEMA).groupBy(*GIFTS_SCHEMA.names)
                .agg(F.sum("copies").alias("copies")))


class IncrementalMaster(GiftStreamJob):
    """The RFM master table kept current from the gift stream.

    The running gift summary is the job's state (see :class:`GiftSummaryStream`).
    Quintile edges span all donors, so after each batch's summary upsert the
    master is rescored as a whole and the new version replaces the old one.
    Early batches can hold too few different donors to score; the master then
    waits for the next batch, and only the result fails if none can be scored.
    """

    name = "rfm_master_incremental"

    def __init__(self, folder: str, constituents: DataFrame, as_of=DEFAULT_AS_OF):
        super().__init__(folder)
        self.constituents = constituents
        self.as_of = as_of_value(as_of)
        self.summary = GiftSummaryStream(f"{self.folder}/summary_state")
        self.master = Snapshots(f"{self.folder}/master")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        summary = self.summary.update(lines, batch_id)
        try:
            self.master.write(rfm.rfm_master(self.constituents, summary, self.as_of), batch_id)
        except rfm.ScoringError as problem:
            log.warning("batch %d leaves the master table as it is: %s", batch_id, problem)

    def result(self, spark: SparkSession) -> DataFrame:
        if self.master.batches(spark)[-1:] != self.summary.summary.batches(spark)[-1:]:
            return rfm.rfm_master(self.constituents, self.summary.result(spark), self.as_of)
        return self.master.read(spark)
