"""Merge constituents that are on file more than once, and move their gifts along."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import KEY


def merged_constituents(constituents: DataFrame, merges: DataFrame) -> DataFrame:
    """One row per group of ``merges`` (CONSTITUENT_ID, group_id) and one for every constituent in none.

    Takes cleaned constituents, whose dates are text of one form. Names, types and states come from the
    smallest id that has one; counts and amounts add up. ``members`` counts the records in a row. All of it is
    one aggregation that combines map-side, so a large group costs one partial row per partition.
    """
    known = {c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col(KEY))) for c in ("NAME", "CONSTITUENT_TYPE", "STATE")}
    known |= {c: F.sum(c) for c in ("TOTAL_GIFTS", "TOTAL_GIFT_AMOUNT")}
    known |= {"FIRST_GIFT_DATE": F.min("FIRST_GIFT_DATE"), "LAST_GIFT_DATE": F.max("LAST_GIFT_DATE"),
              "LAST_GIFT_DATE_TRANS": F.max("LAST_GIFT_DATE_TRANS"), "members": F.count(F.lit(1))}
    return (constituents.select(KEY, *[c for c in known if c != "members"])
            .join(merges.select(KEY, "group_id"), KEY, "left")
            .groupBy(F.coalesce("group_id", KEY).alias("_id")).agg(*[value.alias(c) for c, value in known.items()])
            .withColumnRenamed("_id", KEY))


def moved_gifts(lines: DataFrame, merges: DataFrame) -> DataFrame:
    """All gift lines, each under the constituent that its giver went into."""
    giver = F.coalesce("group_id", KEY).alias(KEY)
    return (lines.join(merges.select(KEY, "group_id"), KEY, "left")
            .select(*[giver if c == KEY else F.col(f"`{c}`") for c in lines.columns]))
