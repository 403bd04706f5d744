"""Portfolios for two fundraisers with a comparable mix of donors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.segments import NOT_ACTIONABLE
from ..operators.ranking import global_row_number
from ..sources.tables import KEY
from .rfm import amount_is_valid

SEGMENT, AMOUNT = "RFM_Segment", "TOTAL_GIFT_AMOUNT"


def fundraiser_portfolios(master: DataFrame) -> DataFrame:
    """Deal the actionable donors of the master table to portfolios 1 and 2.

    The donors of a segment are ranked by amount (missing ones count as 0, ties
    go by key) and dealt in turn. Neighbours in that order are close, so both
    portfolios get as many donors of a segment, give or take one, and sums that
    differ by no more than its largest and smallest amount do. In a segment of
    odd size, a place of amount 0 is dealt as well and then dropped.

    Ranks come from one distributed sort; a segment that holds most donors is
    spread over many tasks.
    """
    donors = master.where(~F.col(SEGMENT).isin(*NOT_ACTIONABLE)).select(
        KEY, SEGMENT, AMOUNT, F.when(amount_is_valid(F.col(AMOUNT)), F.col(AMOUNT)).otherwise(0.0).alias("value"))
    odd = donors.groupBy(SEGMENT).count().where(F.col("count") % 2 == 1)
    spare = odd.select(F.lit(None).cast("bigint").alias(KEY), SEGMENT, F.lit(None).cast("double").alias(AMOUNT),
                       F.lit(0.0).alias("value"))
    # With the spare places every segment has an even size, so places can be dealt through all of them.
    ranked = global_row_number(donors.unionByName(spare), [SEGMENT, "value", F.col(KEY).asc_nulls_first()], "place")
    return ranked.where(F.col(KEY).isNotNull()).select(
        KEY, SEGMENT, AMOUNT, (F.col("place") % 2 + 1).cast("int").alias("portfolio"))
