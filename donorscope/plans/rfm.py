"""RFM scoring: the master job, the profile job and their building blocks.

Both jobs pick a scoring population (a positive gift count and a usable last
gift date), find the exact quintile cut points of recency, frequency and
monetary value over it, and score every row with one projection. The cut
points are a handful of order statistics (see ``operators.order_stats``), so
scoring needs no global sort, no per-row rank and no join back: the scores are
plain comparisons against literals, fused into the scan-and-join stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_of_value, parse_date_text, recency_above, recency_days
from ..functions.scoring import (QUINTILES, QuintileCut, bin_from_cut, edge_positions,
                                 edges_from_values, needed_positions)
from ..functions.segments import MASTER_UNSCORED, PROFILE_UNSCORED, segment_label
from ..operators.order_stats import order_statistics
from ..operators.ranking import global_row_number
from ..session import run_folder
from ..sources.sinks import write_and_read_back
from ..sources.tables import KEY
from .reconcile import RELIABLE_COUNT, RELIABLE_LAST, reconcile_constituents, reliable_summary

SCORE_COLS = ["R_Score", "F_Score", "M_Score", "RFM_Score_Sum", "RFM_Segment"]
RECENCY = "RECENCY"
SCORED_AMOUNT = "_SCORED_AMOUNT"


class ScoringError(ValueError):
    """The population cannot be cut into quintiles (too few donors or tied edges)."""


def amount_is_valid(c: Column) -> Column:
    """Neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def is_scored(count_col: str, date_col: str) -> Column:
    return (F.col(count_col) > 0) & F.col(date_col).isNotNull()


def scoring_population(df: DataFrame, date_col: str, as_of, count_col: str = "TOTAL_GIFTS",
                       amount_col: str = "TOTAL_GIFT_AMOUNT") -> DataFrame:
    """Narrow scoring population: key, count, recency and scoreable amount."""
    return (df.filter(is_scored(count_col, date_col))
            .select(F.col(KEY), F.col(count_col).alias("TOTAL_GIFTS"),
                    recency_days(F.col(date_col), as_of).alias(RECENCY),
                    F.when(amount_is_valid(F.col(amount_col)), F.col(amount_col))
                    .alias(SCORED_AMOUNT)))


@dataclass
class RfmCuts:
    """Order statistics behind the three scores, plus the population sizes."""

    recency: QuintileCut
    frequency: QuintileCut
    monetary: QuintileCut


def inner_positions(n: int) -> list[int]:
    """Sorted positions just below the four inner quintile edges of ``n`` values."""
    return [fl for _, fl, _ in edge_positions(n)[1:QUINTILES]]


def edges_of_two_or_more(problem: str) -> Callable[[int], list[int]]:
    """``needed_positions``, but fewer than two values fail with ``problem``."""
    def positions(n: int) -> list[int]:
        if n < 2:
            raise ScoringError(f"{problem}, found {n}")
        return needed_positions(n)
    return positions


def compute_cuts(population: DataFrame, *, allow_repeated_edges: bool = False,
                 num_partitions: int | None = None) -> RfmCuts:
    """Exact quintile order statistics of recency, gift count and amount.

    All three, the key tie-break of the frequency order included, are resolved
    in one batched selection over one pass of the population, which also counts it.
    Fails like the exported scores do: with fewer than two donors, or when two
    quintile edges of recency or amount coincide (unless ``allow_repeated_edges``,
    which leaves the affected bins empty instead).
    """
    hits = order_statistics(_metric_values(population), {
        0: edges_of_two_or_more("quintile scores need at least two scored donors"), 1: inner_positions,
        2: edges_of_two_or_more("monetary quintiles need at least two donor amounts")}, num_partitions=num_partitions)
    # The last edge is the largest value: all values are below it or equal to it.
    n, n_m = (max(h.below + h.count for h in hits[g].values()) for g in (0, 2))
    fvalues = {p: (int(h.value), h.tie_break) for p, h in hits[1].items()}
    recency = QuintileCut(n, {p: (h.value,) for p, h in hits[0].items()})
    monetary = QuintileCut(n_m, {p: (h.value,) for p, h in hits[2].items()})
    frequency = QuintileCut(n, fvalues)
    if not allow_repeated_edges:
        for name, cut in (("recency", recency), ("amount", monetary)):
            edges = cut.edges()
            if any(a == b for a, b in zip(edges, edges[1:])):
                raise ScoringError(
                    f"two quintile edges of {name} are equal ({edges}); "
                    "too many tied values to form five distinct bins")
    return RfmCuts(recency, frequency, monetary)


def _metric_values(population: DataFrame) -> DataFrame:
    """Long form (g, v, v2) of the three metrics: 0 recency, 1 gift count
    (tie-broken by key), 2 scoreable amount (rows without one drop)."""
    zero = F.lit(0).cast("bigint")

    def fields(g: int, v: Column, v2: Column) -> Column:
        return F.struct(F.lit(g).alias("g"), v.cast("double").alias("v"), v2.alias("v2"))

    values = F.array(fields(0, F.col(RECENCY), zero),
                     fields(1, F.col("TOTAL_GIFTS"), F.col(KEY)),
                     fields(2, F.col(SCORED_AMOUNT), zero))
    return (population.select(F.explode(values).alias("m"))
            .select("m.g", "m.v", "m.v2").filter(F.col("v").isNotNull()))


def score_columns(date_col: str, as_of, cuts: RfmCuts, count_col: str = "TOTAL_GIFTS",
                  amount_col: str = "TOTAL_GIFT_AMOUNT") -> dict[str, Column]:
    """R, F and M for every row, 0 where unscored.

    Plain comparisons against the cut points: one projection, no join.
    """
    scored = is_scored(count_col, date_col)
    r_bin = F.lit(1)
    for (t,) in cuts.recency.thresholds():
        r_bin = r_bin + F.when(recency_above(date_col, int(t), as_of), 1).otherwise(0)
    r = F.when(scored, F.lit(QUINTILES + 1) - r_bin).otherwise(0)
    f = F.when(scored, bin_from_cut([F.col(count_col), F.col(KEY)], cuts.frequency)).otherwise(0)
    m = F.when(scored & amount_is_valid(F.col(amount_col)),
               bin_from_cut([F.col(amount_col)], cuts.monetary)).otherwise(0)
    return {"R_Score": r.cast("int"), "F_Score": f.cast("int"), "M_Score": m.cast("int")}


def sum_and_segment(count_col: str, unscored_label: str, prefix: str = "") -> dict[str, Column]:
    """Score sum and segment label from already computed score columns."""
    r, f, m = (F.col(prefix + c) for c in ("R_Score", "F_Score", "M_Score"))
    return {prefix + "RFM_Score_Sum": (r + f + m).cast("int"),
            prefix + "RFM_Segment": segment_label(F.col(count_col), r, f, m, unscored_label)}


def with_scores(df: DataFrame, date_col: str, as_of, cuts: RfmCuts, unscored_label: str) -> DataFrame:
    """Append R, F, M, then their sum and the segment (two small projections,
    so the segment rules read the scores instead of re-deriving them)."""
    scored = df.withColumns(score_columns(date_col, as_of, cuts))
    return scored.withColumns(sum_and_segment("TOTAL_GIFTS", unscored_label))


def master_cuts(reconciled: DataFrame, as_of, **kw) -> RfmCuts:
    return compute_cuts(scoring_population(reconciled, "LAST_GIFT_DATE", as_of), **kw)


def rfm_master(constituents: DataFrame, summary: DataFrame, as_of=None, extra: Iterable[str] = (), **kw) -> DataFrame:
    """The master table: reconciled constituents with RFM scores and segments.

    The reconciled table is written once, so that finding the cut points and
    scoring don't repeat the join. ``extra`` names summary columns to keep.
    """
    as_of = as_of_value(as_of)
    reconciled = write_and_read_back(reconcile_constituents(constituents, summary, extra),
                                     run_folder(constituents.sparkSession, "reconciled"))
    cuts = master_cuts(reconciled, as_of, **kw)
    return with_scores(reconciled, "LAST_GIFT_DATE", as_of, cuts, MASTER_UNSCORED)


PROFILE_DATE = "_PROFILE_SCORING_DATE"


def profile_dates(constituents: DataFrame) -> DataFrame:
    """Parse both last-gift dates; the scoring date prefers the transaction date."""
    parsed = constituents.withColumns({
        "LAST_GIFT_DATE": parse_date_text("LAST_GIFT_DATE"),
        "LAST_GIFT_DATE_TRANS": parse_date_text("LAST_GIFT_DATE_TRANS"),
    })
    return parsed.withColumn(PROFILE_DATE, F.coalesce("LAST_GIFT_DATE_TRANS", "LAST_GIFT_DATE"))


def rfm_profile(constituents: DataFrame, as_of=None, **kw) -> DataFrame:
    """Constituents scored from their own profile, preferring the transaction date."""
    as_of = as_of_value(as_of)
    parsed = profile_dates(constituents)
    cuts = compute_cuts(scoring_population(parsed, PROFILE_DATE, as_of), **kw)
    return with_scores(parsed, PROFILE_DATE, as_of, cuts, PROFILE_UNSCORED).drop(PROFILE_DATE)


def rfm_scores(constituents: DataFrame, summary: DataFrame, as_of=None, **kw) -> DataFrame:
    """Recency and the three scores of each scored donor of the master job."""
    as_of = as_of_value(as_of)
    reconciled = reconcile_constituents(constituents, summary)
    cuts = master_cuts(reconciled, as_of, **kw)
    scored = with_scores(reconciled.filter(is_scored("TOTAL_GIFTS", "LAST_GIFT_DATE")),
                         "LAST_GIFT_DATE", as_of, cuts, MASTER_UNSCORED)
    return scored.select(KEY, recency_days(F.col("LAST_GIFT_DATE"), as_of).alias(RECENCY),
                         "R_Score", "F_Score", "M_Score")


def quintile_edge_rows(cuts: RfmCuts) -> list[tuple]:
    """(metric, k, edge, n_values) rows for recency, frequency rank and amount."""
    rows = []
    for metric, cut in (("recency", cuts.recency), ("monetary", cuts.monetary)):
        for k, edge in enumerate(cut.edges()):
            rows.append((metric, k, float(edge), cut.n))
    n = cuts.frequency.n
    # The frequency order's values are its row numbers 1..n.
    ranks = {p: float(p + 1) for p in needed_positions(n)}
    for k, edge in enumerate(edges_from_values(n, ranks)):
        rows.append(("frequency_rank", k, float(edge), n))
    return rows


def quintile_edges(constituents: DataFrame, summary: DataFrame, as_of=None, **kw) -> DataFrame:
    """The six exact quintile edges of recency, frequency rank and amount."""
    as_of = as_of_value(as_of)
    reconciled = reconcile_constituents(constituents, summary)
    cuts = master_cuts(reconciled, as_of, allow_repeated_edges=True, **kw)
    spark = constituents.sparkSession
    return spark.createDataFrame(quintile_edge_rows(cuts),
                                 "metric string, k int, edge double, n_values bigint")


def profile_and_master(constituents: DataFrame, summary: DataFrame, as_of=None, **kw) -> DataFrame:
    """Key plus both jobs' scores side by side, from one scan and one join.

    Since scores are projections against cut points, both jobs can be scored
    on the same joined row: no second pass over the constituents and no join
    between the two outputs.
    """
    as_of = as_of_value(as_of)
    reconciled = reconcile_constituents(constituents, summary)
    m_cuts = master_cuts(reconciled, as_of, **kw)
    parsed = profile_dates(constituents)
    p_cuts = compute_cuts(scoring_population(parsed, PROFILE_DATE, as_of), **kw)
    profile_side = constituents.select(
        KEY, "TOTAL_GIFTS", "TOTAL_GIFT_AMOUNT",
        parse_date_text("LAST_GIFT_DATE").alias("_LAST"),
        parse_date_text("LAST_GIFT_DATE_TRANS").alias("_TRANS"))
    joined = profile_side.join(reliable_summary(summary), KEY, "left").select(
        KEY, "TOTAL_GIFTS", "TOTAL_GIFT_AMOUNT",
        F.coalesce("_TRANS", "_LAST").alias(PROFILE_DATE),
        F.coalesce(F.col(RELIABLE_COUNT), F.col("TOTAL_GIFTS")).alias("_M_GIFTS"),
        F.coalesce(F.col(RELIABLE_LAST), F.col("_LAST")).alias("_M_DATE"))
    prof = {"p_" + k: v for k, v in score_columns(PROFILE_DATE, as_of, p_cuts).items()}
    mast = {"m_" + k: v for k, v in score_columns("_M_DATE", as_of, m_cuts, count_col="_M_GIFTS").items()}
    scored = joined.withColumns({**prof, **mast})
    scored = scored.withColumns({**sum_and_segment("TOTAL_GIFTS", PROFILE_UNSCORED, "p_"),
                                 **sum_and_segment("_M_GIFTS", MASTER_UNSCORED, "m_")})
    return scored.select(
        KEY, F.col("p_RFM_Segment").alias("profile_segment"), F.col("p_RFM_Score_Sum").alias("profile_sum"),
        F.col("m_RFM_Segment").alias("master_segment"), F.col("m_RFM_Score_Sum").alias("master_sum"))


def frequency_rank(constituents: DataFrame, summary: DataFrame, as_of=None,
                   num_partitions: int | None = None) -> DataFrame:
    """Row number of each scored master donor ordered by corrected count, then key.

    Distributed: range partitions over the full (count, key) order, see
    ``operators.ranking.global_row_number``.
    """
    as_of = as_of_value(as_of)
    population = scoring_population(reconcile_constituents(constituents, summary),
                                    "LAST_GIFT_DATE", as_of).select(KEY, "TOTAL_GIFTS")
    return global_row_number(population, ["TOTAL_GIFTS", KEY], "frequency_rank",
                             num_partitions=num_partitions)


def frequency_cut(population: DataFrame, n: int, *, num_partitions: int | None = None) -> QuintileCut:
    """Exact (gift count, key) order statistics of the frequency order alone."""
    inner = [fl for _, fl, _ in edge_positions(n)[1:QUINTILES]]
    frame = population.select(F.lit(1).alias("g"), F.col("TOTAL_GIFTS").cast("double").alias("v"),
                              F.col(KEY).alias("v2"))
    hits = order_statistics(frame, {1: inner}, num_partitions=num_partitions)[1]
    return QuintileCut(n, {p: (int(h.value), h.tie_break) for p, h in hits.items()})


def _group_condition(column: str, value) -> Column:
    return F.col(column).isNull() if value is None else F.col(column) == F.lit(value)


def compute_group_cuts(population: DataFrame, group_col: str, *,
                       num_partitions: int | None = None) -> dict[object, RfmCuts]:
    """Quintile cuts per value of ``group_col`` (null is its own group).

    All groups and all three metrics are resolved in one batched selection
    (group g, metric j becomes selection group 3g + j), so a group holding
    most donors is just a larger input to the same jobs, never one task.
    Groups with fewer than two donors or amounts, or with two equal edges of
    recency or amount, are left out of the result.
    """
    sizes = population.groupBy(group_col).agg(F.count(F.lit(1)).alias("n"),
                                              F.count(SCORED_AMOUNT).alias("n_m")).collect()
    groups = [(row[group_col], int(row["n"]), int(row["n_m"])) for row in sizes
              if row["n"] >= 2 and row["n_m"] >= 2]
    if not groups:
        return {}
    index = F.lit(None).cast("int")
    for i, (value, _, _) in reversed(list(enumerate(groups))):
        index = F.when(_group_condition(group_col, value), F.lit(i)).otherwise(index)
    positions = {}
    for i, (_, n, n_m) in enumerate(groups):
        positions[3 * i] = needed_positions(n)
        positions[3 * i + 1] = [fl for _, fl, _ in edge_positions(n)[1:QUINTILES]]
        positions[3 * i + 2] = needed_positions(n_m)
    zero = F.lit(0).cast("bigint")
    gi = F.col("_gi") * 3

    def fields(j: int, v: Column, v2: Column) -> Column:
        return F.struct((gi + j).alias("g"), v.cast("double").alias("v"), v2.alias("v2"))

    values = F.array(fields(0, F.col(RECENCY), zero),
                     fields(1, F.col("TOTAL_GIFTS"), F.col(KEY)),
                     fields(2, F.col(SCORED_AMOUNT), zero))
    frame = (population.withColumn("_gi", index).filter(F.col("_gi").isNotNull())
             .select(F.explode(values).alias("m")).select("m.g", "m.v", "m.v2")
             .filter(F.col("v").isNotNull()))
    hits = order_statistics(frame, positions, num_partitions=num_partitions)
    out = {}
    for i, (value, n, n_m) in enumerate(groups):
        fvalues = {p: (int(h.value), h.tie_break) for p, h in hits[3 * i + 1].items()}
        cuts = RfmCuts(QuintileCut(n, {p: (h.value,) for p, h in hits[3 * i].items()}),
                       QuintileCut(n, fvalues),
                       QuintileCut(n_m, {p: (h.value,) for p, h in hits[3 * i + 2].items()}))
        if all(a != b for cut in (cuts.recency, cuts.monetary)
               for a, b in zip(cut.edges(), cut.edges()[1:])):
            out[value] = cuts
    return out


def rfm_scores_by_type(constituents: DataFrame, summary: DataFrame, as_of=None, **kw) -> DataFrame:
    """Master-job donors scored against peers of the same constituent type.

    The type is trimmed and lower-cased; null is a group of its own. Scores
    are comparisons against each group's cut points, picked per row by a
    CASE over the (few) types, so scoring is one projection of the population.
    """
    as_of = as_of_value(as_of)
    reconciled = reconcile_constituents(constituents, summary)
    population = (reconciled.filter(is_scored("TOTAL_GIFTS", "LAST_GIFT_DATE"))
                  .select(KEY, F.lower(F.trim(F.col("CONSTITUENT_TYPE"))).alias("constituent_type"),
                          "TOTAL_GIFTS", recency_days(F.col("LAST_GIFT_DATE"), as_of).alias(RECENCY),
                          F.when(amount_is_valid(F.col("TOTAL_GIFT_AMOUNT")), F.col("TOTAL_GIFT_AMOUNT"))
                          .alias(SCORED_AMOUNT)))
    cuts = compute_group_cuts(population, "constituent_type", **kw)
    if not cuts:
        return population.filter(F.lit(False)).select(
            KEY, "constituent_type", *[F.lit(0).cast("int").alias(c) for c in ("R_Score", "F_Score", "M_Score")])
    r = f = m = F.lit(None).cast("int")
    keep = F.lit(False)
    for value, cut in cuts.items():
        cond = _group_condition("constituent_type", value)
        r_bin = F.lit(1)
        for (t,) in cut.recency.thresholds():
            r_bin = r_bin + F.when(F.col(RECENCY) > F.lit(t), 1).otherwise(0)
        r = F.when(cond, F.lit(QUINTILES + 1) - r_bin).otherwise(r)
        f = F.when(cond, bin_from_cut([F.col("TOTAL_GIFTS"), F.col(KEY)], cut.frequency)).otherwise(f)
        m = F.when(cond, F.when(F.col(SCORED_AMOUNT).isNotNull(),
                                bin_from_cut([F.col(SCORED_AMOUNT)], cut.monetary)).otherwise(0)).otherwise(m)
        keep = keep | cond
    return population.filter(keep).select(KEY, "constituent_type", r.cast("int").alias("R_Score"),
                                          f.cast("int").alias("F_Score"), m.cast("int").alias("M_Score"))
