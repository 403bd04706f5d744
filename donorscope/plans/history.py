"""Master segments at past year-ends: migration between two runs and a
slowly changing history over many.

Each year-end run scores from what the gift lines showed then: the current
gift table restricted to gifts dated on or before the cutoff, summarized per
constituent, then reconciled, scored and segmented like the master job, as of
the midnight after the cutoff. The current gift table is built once per job
(one shuffle by GIFT_ID) and checkpointed; every run is a filter of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.current import current_gifts
from ..session import ensure_checkpoint_dir
from ..sources.sinks import filesystem, write_and_read_back
from ..sources.tables import KEY
from .gifts import AMOUNT, CID, DATE, summarize_current
from .rfm import rfm_master


def current_gift_facts(lines: DataFrame) -> DataFrame:
    """Current gifts narrowed to what the summary needs, checkpointed once."""
    ensure_checkpoint_dir(lines.sparkSession)
    return current_gifts(lines, [CID, DATE, AMOUNT]).checkpoint(eager=True)


def as_of_after(cutoff: dt.date) -> dt.datetime:
    """The midnight that ends ``cutoff``."""
    return dt.datetime(cutoff.year, cutoff.month, cutoff.day) + dt.timedelta(days=1)


def segments_at(constituents: DataFrame, facts: DataFrame, cutoff: dt.date) -> DataFrame:
    """(CONSTITUENT_ID, RFM_Segment) of the master job run at ``cutoff``."""
    summary = summarize_current(facts.filter(F.col(DATE) <= F.lit(cutoff)))
    master = rfm_master(constituents, summary, as_of_after(cutoff))
    return master.select(KEY, "RFM_Segment")


def segment_migration(constituents: DataFrame, lines: DataFrame,
                      from_cutoff: dt.date = dt.date(2024, 12, 31),
                      to_cutoff: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Constituents per (from_segment, to_segment) between two year-end runs.

    Both runs hold one row per constituent, so the join is one-to-one on the
    key (no hot key) and the final aggregate has at most 81 groups.
    """
    facts = current_gift_facts(lines)
    before = segments_at(constituents, facts, from_cutoff).withColumnRenamed("RFM_Segment", "from_segment")
    after = segments_at(constituents, facts, to_cutoff).withColumnRenamed("RFM_Segment", "to_segment")
    return (before.join(after, KEY, "full_outer")
            .groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("constituents")))


HISTORY = "history-"
HISTORY_SCHEMA = ("CONSTITUENT_ID bigint, RFM_Segment string, valid_from date, "
                  "valid_to date, is_current boolean")


def apply_run(history: DataFrame, segments: DataFrame, cutoff: dt.date,
              applied_through: dt.date | None = None) -> DataFrame:
    """Upsert one run into the history: close rows whose segment changed,
    open rows for changed and new constituents, keep the rest.

    A run at or before ``applied_through`` (the latest cutoff already applied)
    returns the history unchanged, so re-applying a cutoff changes nothing.
    Closed rows pass through untouched; only open rows meet the run in a
    one-to-one join by key.
    """
    if applied_through is not None and cutoff <= applied_through:
        return history
    day = F.lit(cutoff)
    closed = history.filter(~F.col("is_current"))
    open_rows = history.filter(F.col("is_current")).alias("h")
    run = segments.alias("s")
    joined = open_rows.join(run, F.col("h.CONSTITUENT_ID") == F.col("s.CONSTITUENT_ID"), "full_outer")
    key = F.coalesce(F.col("h.CONSTITUENT_ID"), F.col("s.CONSTITUENT_ID"))
    stale = F.col("h.valid_from") >= day  # this cutoff (or a later one) is already applied
    same = F.col("h.RFM_Segment").eqNullSafe(F.col("s.RFM_Segment"))
    has_open = F.col("h.CONSTITUENT_ID").isNotNull()
    in_run = F.col("s.CONSTITUENT_ID").isNotNull()
    keep_open = has_open & (stale | same | ~in_run)
    close = has_open & ~stale & ~same & in_run
    opened = in_run & (~has_open | close)
    kept = joined.filter(keep_open).select(
        key.alias(KEY), F.col("h.RFM_Segment").alias("RFM_Segment"), F.col("h.valid_from").alias("valid_from"),
        F.col("h.valid_to").alias("valid_to"), F.col("h.is_current").alias("is_current"))
    closing = joined.filter(close).select(
        key.alias(KEY), F.col("h.RFM_Segment").alias("RFM_Segment"), F.col("h.valid_from").alias("valid_from"),
        day.alias("valid_to"), F.lit(False).alias("is_current"))
    opening = joined.filter(opened).select(
        key.alias(KEY), F.col("s.RFM_Segment").alias("RFM_Segment"), day.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
    return closed.unionByName(kept).unionByName(closing).unionByName(opening)


def year_ends(first_year: int, last_year: int) -> list[dt.date]:
    return [dt.date(y, 12, 31) for y in range(first_year, last_year + 1)]


def applied_cutoffs(spark: SparkSession, folder: str) -> list[dt.date]:
    """The cutoffs whose history tables in ``folder`` are complete, earliest first."""
    fs, root = filesystem(spark, folder)
    if not fs.exists(root):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    return sorted(dt.date.fromisoformat(name.removeprefix(HISTORY)) for name in names if name.startswith(HISTORY)
                  and fs.exists(filesystem(spark, f"{folder}/{name}/_SUCCESS")[1]))


def segment_history(spark: SparkSession, constituents: DataFrame, lines: DataFrame, folder: str,
                    cutoffs: list[dt.date] | None = None) -> DataFrame:
    """Keep the segment history in ``folder`` by applying each year-end run in order.

    Every version of the history table has its own folder, and the next run reads
    it back, so a lost executor costs at most the current run. Cutoffs up to the
    latest one applied there are left as they are; running again changes nothing.
    """
    cutoffs = sorted(cutoffs or year_ends(2021, 2025))
    applied = max(applied_cutoffs(spark, folder), default=None)
    ahead = [cutoff for cutoff in cutoffs if applied is None or cutoff > applied]
    history = (spark.createDataFrame([], HISTORY_SCHEMA) if applied is None
               else spark.read.schema(HISTORY_SCHEMA).parquet(f"{folder}/{HISTORY}{applied}"))
    facts = current_gift_facts(lines) if ahead else None
    for cutoff in ahead:
        updated = apply_run(history, segments_at(constituents, facts, cutoff), cutoff, applied)
        history = write_and_read_back(updated, f"{folder}/{HISTORY}{cutoff}")
        applied = cutoff
    return history
