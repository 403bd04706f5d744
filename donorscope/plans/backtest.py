"""Whether segments predict giving, tested at a past date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.segments import MASTER_UNSCORED
from ..operators.current import POSTED, current_gifts
from ..session import run_folder
from ..sources.sinks import write_and_read_back
from .gifts import AMOUNT, CID, DATE, summarize_current
from .rfm import SCORE_COLS, master_cuts, with_scores

CUTOFF = dt.date(2025, 1, 1)


def segments_known_at(lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """The master segment of each giver from the lines posted before ``cutoff`` (midnight UTC) alone.

    Later corrections and late lines are not known yet, so they change nothing.
    """
    moment = dt.datetime(cutoff.year, cutoff.month, cutoff.day)
    posted_before = F.col(POSTED) < F.timestamp_seconds(F.lit(int(moment.replace(tzinfo=dt.timezone.utc).timestamp())))
    history = current_gifts(lines.where(posted_before), [CID, DATE, AMOUNT]).where(F.col(DATE) < F.lit(cutoff))
    givers = summarize_current(history).select(
        CID, "TOTAL_GIFTS", F.col("TOTAL_GIFT_AMOUNT").cast("double").alias("TOTAL_GIFT_AMOUNT"),
        F.col("MOST_RECENT_GIFT").cast("timestamp_ntz").alias("LAST_GIFT_DATE"))
    givers = write_and_read_back(givers, run_folder(lines.sparkSession, "known-givers"))
    scored = with_scores(givers, "LAST_GIFT_DATE", moment, master_cuts(givers, moment), MASTER_UNSCORED)
    return scored.select(CID, SCORE_COLS[-1])


def segment_backtest(lines: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """How each segment known at ``cutoff`` gave in the year that followed.

    Outcomes are the positive current gifts of that year over all lines. They
    reduce to one row per giver before the join, which is one to one.
    """
    after = F.col(DATE).between(F.lit(cutoff), F.date_sub(F.add_months(F.lit(cutoff), 12), 1))
    outcome = (current_gifts(lines, [CID, DATE, AMOUNT]).where(F.col(CID).isNotNull() & after & (F.col(AMOUNT) > 0))
               .groupBy(CID).agg(F.sum(AMOUNT).alias("given")))
    return (segments_known_at(lines, cutoff).join(outcome, CID, "left").groupBy("RFM_Segment")
            .agg(F.count("*").alias("constituents"), F.count("given").alias("givers"),
                 F.coalesce(F.sum("given"), F.lit(0)).cast("decimal(28,2)").alias("amount"))
            .select("RFM_Segment", "constituents", "givers",
                    (F.col("givers") / F.col("constituents")).alias("response_rate"), "amount"))
