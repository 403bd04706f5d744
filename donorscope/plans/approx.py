"""Cheap, approximate answers with stated error bounds.

Each job here trades a bounded error for a pass that needs no exact order
statistics or exact distinct counts:

* quantiles come from ``percentile_approx`` (a mergeable Greenwald-Khanna
  summary per partition; rank error at most ``n / accuracy``),
* distinct counts from ``approx_count_distinct`` (HyperLogLog++),
* heavy hitters are counted exactly, as one map-side aggregate per donor is cheap,
* segment sizes from a Bernoulli sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_of_value
from ..functions.gifts import month_text
from ..functions.scoring import QUINTILES, bin_from_cut, edge_positions
from ..operators.current import current_gifts
from ..session import ensure_checkpoint_dir
from ..sources.tables import KEY
from .reconcile import reconcile_constituents
from .rfm import RECENCY, SCORED_AMOUNT, frequency_cut, scoring_population

# Rank error of the quantile summaries: at most n / QUANTILE_ACCURACY ranks.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-donor sketch (2% is four of them).
DISTINCT_RSD = 0.005


def _position_probability(position: int, n: int) -> float:
    """Probability whose ``percentile_approx`` answer sits at 0-based ``position``."""
    return (position + 0.5) / n


def _approx_cuts(population: DataFrame, accuracy: int):
    """Approximate values at the floor edge positions of recency and amount,
    with exact min, max and population sizes: one aggregate pass."""
    sizes = population.agg(F.count(F.lit(1)).alias("n"), F.count(SCORED_AMOUNT).alias("n_m")).first()
    n, n_m = int(sizes["n"]), int(sizes["n_m"])
    if n < 2 or n_m < 2:
        raise ValueError(f"quintiles need at least two values, found {n} recencies and {n_m} amounts")

    def inner_probs(count: int) -> list[float]:
        return [_position_probability(round((count - 1) * k / QUINTILES), count)
                for k in range(1, QUINTILES)]

    row = population.agg(
        F.min(RECENCY).alias("r_min"), F.max(RECENCY).alias("r_max"),
        F.percentile_approx(RECENCY, inner_probs(n), accuracy).alias("r_inner"),
        F.min(SCORED_AMOUNT).alias("m_min"), F.max(SCORED_AMOUNT).alias("m_max"),
        F.percentile_approx(SCORED_AMOUNT, inner_probs(n_m), accuracy).alias("m_inner")).first()
    return {
        "recency": (n, [row["r_min"], *row["r_inner"], row["r_max"]]),
        "monetary": (n_m, [row["m_min"], *row["m_inner"], row["m_max"]]),
    }


def approx_quantile_edges(constituents: DataFrame, summary: DataFrame, as_of=None,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(metric, k, edge, n_values): each edge a population value whose rank is
    within ``n / accuracy`` of the exact edge position (plus half a rank)."""
    as_of = as_of_value(as_of)
    population = scoring_population(reconcile_constituents(constituents, summary),
                                    "LAST_GIFT_DATE", as_of)
    cuts = _approx_cuts(population, accuracy)
    rows = []
    for metric, (n, edges) in cuts.items():
        running = None
        for k, edge in enumerate(edges):
            value = float(edge)
            running = value if running is None else max(running, value)
            rows.append((metric, k, running, n))
    return constituents.sparkSession.createDataFrame(
        rows, "metric string, k int, edge double, n_values bigint")


def _approx_floor_thresholds(population: DataFrame, accuracy: int):
    """Per metric, approximate values at the floor positions of inner edges.

    Scores compare against these values just as the exact scores compare
    against the exact order statistics at the same positions.
    """
    sizes = population.agg(F.count(F.lit(1)).alias("n"), F.count(SCORED_AMOUNT).alias("n_m")).first()
    n, n_m = int(sizes["n"]), int(sizes["n_m"])
    if n < 2 or n_m < 2:
        raise ValueError(f"quintiles need at least two values, found {n} recencies and {n_m} amounts")

    def probs(count: int) -> list[float]:
        return [_position_probability(fl, count) for _, fl, _ in edge_positions(count)[1:QUINTILES]]

    row = population.agg(
        F.percentile_approx(RECENCY, probs(n), accuracy).alias("r"),
        F.percentile_approx(SCORED_AMOUNT, probs(n_m), accuracy).alias("m")).first()
    return n, list(row["r"]), list(row["m"])


def _count_above(value: Column, thresholds: list) -> Column:
    total = F.lit(1)
    for t in thresholds:
        total = total + F.when(value > F.lit(t), 1).otherwise(0)
    return total


def approx_rfm_scores(constituents: DataFrame, summary: DataFrame, as_of=None,
                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Master-job donors scored from approximate recency and amount cut points.

    Frequency stays exact (its order includes the key tie-break, and the exact
    selection costs little next to it); recency and amount compare against
    ``percentile_approx`` values, so ties still share a score and scores stay
    monotone, and only donors within the rank error of an edge can move by one.
    """
    as_of = as_of_value(as_of)
    reconciled = reconcile_constituents(constituents, summary)
    population = scoring_population(reconciled, "LAST_GIFT_DATE", as_of)
    ensure_checkpoint_dir(population.sparkSession)
    population = population.checkpoint(eager=True)
    n, r_thresholds, m_thresholds = _approx_floor_thresholds(population, accuracy)
    f_cut = frequency_cut(population, n)
    r = F.lit(QUINTILES + 1) - _count_above(F.col(RECENCY), r_thresholds)
    f = bin_from_cut([F.col("TOTAL_GIFTS"), F.col(KEY)], f_cut)
    m = F.when(F.col(SCORED_AMOUNT).isNotNull(), _count_above(F.col(SCORED_AMOUNT), m_thresholds)) \
        .otherwise(0)
    return population.select(KEY, F.col(RECENCY), r.cast("int").alias("R_Score"),
                             f.cast("int").alias("F_Score"), m.cast("int").alias("M_Score"))


def approx_donors_by_month(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct donors per gift month over raw lines (copies included).

    One scan and a shuffle of one sketch per month and partition.
    """
    dated = lines.filter(F.col("CONSTITUENT_ID").isNotNull() & F.col("GIFT_DATE").isNotNull())
    return (dated.groupBy(month_text().alias("month"))
            .agg(F.approx_count_distinct("CONSTITUENT_ID", rsd).alias("donors")))


def heavy_hitter_donors(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Constituents with at least ``share`` of all raw lines with a giver, and their lines.

    Lines are counted before the shuffle, so a donor with a tenth of all lines
    costs one row a task.
    """
    counts = lines.filter(F.col("CONSTITUENT_ID").isNotNull()).groupBy("CONSTITUENT_ID").agg(
        F.count(F.lit(1)).alias("lines"))
    ensure_checkpoint_dir(lines.sparkSession)
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("lines").alias("lines"))
    return counts.join(F.broadcast(total.withColumnRenamed("lines", "total")),
                       F.col("lines") >= share * F.col("total")).select("CONSTITUENT_ID", "lines")


def approx_median_gift_by_fund(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median positive current gift per fund, with the exact gift count."""
    cur = current_gifts(lines, ["FUND_CODE", "GIFT_AMOUNT"]).filter(F.col("GIFT_AMOUNT") > 0)
    return cur.groupBy("FUND_CODE").agg(
        F.percentile_approx("GIFT_AMOUNT", 0.5, accuracy).alias("median_gift"),
        F.count(F.lit(1)).alias("gifts"))


def approx_segment_sizes(master: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Segment sizes estimated from a Bernoulli sample of the master table."""
    sampled = master.select("RFM_Segment").sample(withReplacement=False, fraction=fraction, seed=seed)
    return (sampled.groupBy("RFM_Segment").agg(F.count(F.lit(1)).alias("sampled"))
            .withColumn("estimate", F.col("sampled") / F.lit(float(fraction))))
