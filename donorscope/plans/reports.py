"""Reports over the master table: segment sizes, treemap data and breakdowns.

Each report is a partial-then-final hash aggregate over the scored rows; any
window runs over the aggregated rows only (at most a few hundred groups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import trimmed
from ..functions.segments import NOT_ACTIONABLE
from ..operators.current import current_gifts
from .rfm import amount_is_valid

SEGMENT = "RFM_Segment"
AMOUNT = "TOTAL_GIFT_AMOUNT"


def valid_amount_mean(amount: str = AMOUNT):
    """Mean of the amounts that are neither null nor NaN; null if none."""
    return F.avg(F.when(amount_is_valid(F.col(amount)), F.col(amount)))


def segment_size_report(master: DataFrame) -> DataFrame:
    """Rows per segment, largest first (ties by label): the bar chart's data."""
    return (master.groupBy(SEGMENT).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc(SEGMENT)))


def actionable_segment_report(master: DataFrame) -> DataFrame:
    """Size, mean lifetime giving and display label per actionable segment."""
    stats = (master.filter(~F.col(SEGMENT).isin(*NOT_ACTIONABLE))
             .groupBy(SEGMENT)
             .agg(valid_amount_mean().alias("Monetary_Avg"), F.count(F.lit(1)).alias("Size")))
    return (stats.withColumn("Label", F.format_string("%s\n(n=%d)", F.col(SEGMENT), F.col("Size")))
            .orderBy(SEGMENT))


def score_cell_counts(master: DataFrame) -> DataFrame:
    """Constituents and mean giving per (R, F, M) score combination."""
    return (master.groupBy("R_Score", "F_Score", "M_Score")
            .agg(F.count(F.lit(1)).alias("constituents"), valid_amount_mean().alias("avg_amount")))


def score_sum_histogram(master: DataFrame) -> DataFrame:
    """Constituents per RFM score sum with the running total from the lowest sum.

    The running total is a window over the aggregated sums (at most 16 rows).
    """
    counts = master.groupBy("RFM_Score_Sum").agg(F.count(F.lit(1)).alias("constituents"))
    upto = Window.orderBy("RFM_Score_Sum").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("cumulative", F.sum("constituents").over(upto).cast("bigint"))


def segment_by_type(master: DataFrame) -> DataFrame:
    """Segments per normalized constituent type, with each type's share."""
    typed = master.withColumn("constituent_type", F.lower(trimmed("CONSTITUENT_TYPE")))
    counts = (typed.groupBy("constituent_type", SEGMENT)
              .agg(F.count(F.lit(1)).alias("constituents"), valid_amount_mean().alias("avg_amount")))
    per_type = Window.partitionBy("constituent_type")
    return counts.withColumn("share", F.col("constituents") / F.sum("constituents").over(per_type))


def segment_by_state(master: DataFrame) -> DataFrame:
    """Segments per normalized mailing state."""
    stated = master.withColumn("state", F.upper(trimmed("STATE")))
    return (stated.groupBy("state", SEGMENT)
            .agg(F.count(F.lit(1)).alias("constituents"), valid_amount_mean().alias("avg_amount")))


def segment_crosstab(both: DataFrame) -> DataFrame:
    """Constituents per (profile segment, master segment) pair."""
    return (both.groupBy("profile_segment", "master_segment")
            .agg(F.count(F.lit(1)).alias("constituents")))


def profile_master_diff(both: DataFrame) -> DataFrame:
    """Constituents whose segment differs between the profile and master jobs."""
    return (both.filter(F.col("profile_segment") != F.col("master_segment"))
            .select("CONSTITUENT_ID", "profile_segment", "master_segment", "profile_sum", "master_sum"))


UNMATCHED = "Unmatched"


def campaign_response_by_segment(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Per appeal campaign and master segment of the giver: current gifts,
    distinct donors and net amount. Lines without a giver, or whose giver is
    not in the master table, fall under ``Unmatched``.

    Current lines reduce to one row per (campaign, donor) before they meet
    the master table, so the join carries at most one row per donor and
    campaign: a donor with a third of all lines adds one row per campaign, not
    a third of the shuffle.
    """
    cid = "CONSTITUENT_ID"
    cur = current_gifts(lines, [cid, "GIFT_AMOUNT", "CAMPAIGN_CODE"]).filter(F.col("CAMPAIGN_CODE").isNotNull())
    per_donor = cur.groupBy("CAMPAIGN_CODE", cid).agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("GIFT_AMOUNT").alias("net_amount"))
    joined = per_donor.join(master.select(cid, SEGMENT), cid, "left")
    return joined.groupBy("CAMPAIGN_CODE", F.coalesce(F.col(SEGMENT), F.lit(UNMATCHED)).alias(SEGMENT)).agg(
        F.sum("gifts").alias("gifts"), F.count(cid).alias("donors"),
        F.sum("net_amount").alias("net_amount"))
