"""Funds that a donor may support next, learned from which funds donors support together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.gifts import is_counted
from ..operators.current import current_gifts
from ..session import run_folder
from ..sources.sinks import write_and_read_back
from ..sources.tables import KEY

FUND = "FUND_CODE"
SUGGESTIONS = 3
#: A fund's own donors count as much as so many donors of average habits.
AVERAGE_DONORS = 50


def fund_scores(sets: DataFrame, supports: DataFrame) -> DataFrame:
    """The funds that may follow each set of funds, with a score: (funds, FUND_CODE, score).

    A fund's score is the share of donors expected to support it: the mean, over the funds of the set, of
    its share among their donors, each drawn towards its share among all donors. Candidates are the funds
    that share donors with one of the set, and the most popular ones, of which a set of n funds leaves
    three among the first n + 3. So no set meets every fund.
    """
    donors = supports.select(KEY).distinct().count()
    funds = supports.groupBy(FUND).agg(F.count(F.lit(1)).alias("n")).withColumn("share", F.col("n") / donors)
    # There are as many rows as funds.
    ranked = funds.withColumn("place", F.row_number().over(Window.orderBy(F.desc("n"), FUND)))
    together = (supports.withColumnRenamed(FUND, "own").join(supports, KEY).where(F.col("own") != F.col(FUND))
                .groupBy("own", FUND).agg(F.count(F.lit(1)).alias("both"))
                .join(funds.select(F.col(FUND).alias("own"), F.col("n").alias("own_n")), "own")
                .join(funds.select(FUND, "share"), FUND)
                .select("own", FUND, "share", (F.col("both") / (F.col("own_n") + AVERAGE_DONORS)).alias("gain")))
    owned = (sets.select("funds", F.explode("funds").alias("own"))
             .join(funds.select(F.col(FUND).alias("own"), "n"), "own"))
    weights = owned.groupBy("funds").agg(F.avg(AVERAGE_DONORS / (F.col("n") + AVERAGE_DONORS)).alias("average"))
    near = owned.join(together, "own").select("funds", FUND, "share", (F.col("gain") / F.size("funds")).alias("gain"))
    popular = (sets.select("funds", F.explode(F.sequence(F.lit(1), F.size("funds") + SUGGESTIONS)).alias("place"))
               .join(ranked, "place").select("funds", FUND, "share", F.lit(0.0).alias("gain")))
    return (near.unionByName(popular).where(~F.array_contains("funds", F.col(FUND)))
            .groupBy("funds", FUND).agg(F.max("share").alias("share"), F.sum("gain").alias("gain"))
            .join(weights, "funds", "left")
            .select("funds", FUND, (F.col("gain") + F.col("share") * F.coalesce("average", F.lit(1.0))).alias("score")))


def fund_suggestions(lines: DataFrame, cutoff: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Up to three funds for each donor before ``cutoff`` that it has not supported, best first.

    ``taken`` tells whether the donor gave to the fund in the year from the cutoff. Donors who support the
    same funds get the same suggestions, so these are worked out once for each set of funds.
    """
    spark = lines.sparkSession
    counted = write_and_read_back(
        current_gifts(lines, [KEY, "GIFT_DATE", "GIFT_AMOUNT", FUND]).where(is_counted())
        .groupBy(KEY, FUND).agg(
            F.min("GIFT_DATE").alias("first"),
            F.max(((F.col("GIFT_DATE") >= F.lit(cutoff)) & (F.col("GIFT_DATE") < F.add_months(F.lit(cutoff), 12)))
                  .cast("int")).alias("taken")), run_folder(spark, "donor-funds"))
    past = counted.where(F.col("first") < F.lit(cutoff))
    donors = write_and_read_back(past.groupBy(KEY).agg(F.sort_array(F.collect_set(FUND)).alias("funds")),
                                 run_folder(spark, "fund-sets"))
    scores = fund_scores(donors.select("funds").distinct(), past.where(F.col(FUND).isNotNull()).select(KEY, FUND))
    best = Window.partitionBy("funds").orderBy(F.desc("score"), FUND)
    chosen = (scores.withColumn("suggestion_rank", F.row_number().over(best))
              .where(F.col("suggestion_rank") <= SUGGESTIONS).drop("score"))
    return (donors.join(chosen, "funds").join(counted.select(KEY, FUND, "taken"), [KEY, FUND], "left")
            .select(KEY, "suggestion_rank", FUND, F.coalesce("taken", F.lit(0)).alias("taken")))
