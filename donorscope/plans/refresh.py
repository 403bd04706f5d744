"""The whole donor file in one run: checked gifts, cleaned constituents, master table and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.current import current_gifts
from ..sources.sinks import Version
from .cleaning import constituents_merge_clean
from .gifts import summarize_current
from .reports import actionable_segment_report, segment_size_report
from .rfm import rfm_master
from .validation import PROBLEMS, clean_rows, gift_line_problems, quarantined_rows


def run_report(summary: DataFrame, bad: DataFrame, sizes: DataFrame) -> DataFrame:
    """What a run produced, as rows of (result, part, n_rows).

    Good gifts and constituents are counted already, in the gift summary and in the segment sizes.
    """
    problems = bad.select(F.explode(F.array_distinct(F.col(f"{PROBLEMS}.problem"))).alias("part"), F.lit(1).alias("n"))
    parts = {"gifts": summary.select(F.lit("good").alias("part"), F.col("TOTAL_GIFTS").alias("n")).unionAll(
                 bad.select(F.lit("bad"), F.lit(1))),
             "problems": problems, "master": sizes.select(F.col("RFM_Segment").alias("part"), F.col("count").alias("n"))}
    return reduce(DataFrame.unionAll, (
        rows.groupBy("part").agg(F.sum("n").alias("n_rows")).select(F.lit(result).alias("result"), "part", "n_rows")
        for result, rows in parts.items()))


def donor_file_refresh(constituents: DataFrame, lines: DataFrame, as_of, version: Version) -> DataFrame:
    """Write all tables of a run into ``version`` and return the run report.

    A gift whose latest line has a problem goes to quarantine; no earlier line takes its place.
    """
    checked = version.write("checked_gifts", gift_line_problems(current_gifts(lines), constituents, as_of).drop("copies"))
    good = version.write("gifts", clean_rows(checked))
    bad = version.write("quarantine", quarantined_rows(checked))
    summary = version.write("gift_summary", summarize_current(good))
    cleaned = version.write("constituents", constituents_merge_clean(constituents, good, summary))
    master = version.write("master", rfm_master(cleaned, summary, as_of))
    sizes = version.write("segment_size_report", segment_size_report(master))
    version.write("actionable_segment_report", actionable_segment_report(master))
    return version.write("report", run_report(summary, bad, sizes))
