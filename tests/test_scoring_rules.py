"""Quintile bins and segment rules."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorscope.functions.scoring import (QuintileCut, bin_of_rank, edge_positions,
                                          edges_from_values, needed_positions)
from donorscope.functions.segments import MASTER_UNSCORED, PROFILE_UNSCORED, segment_label


def edge_bins(values):
    """Bins as interpolated-edge binning defines them (first bin closed on the left)."""
    v = sorted(values)
    edges = np.quantile(np.array(v, dtype=float), [k / 5 for k in range(6)], method="linear")
    return [1 + sum(1 for e in edges[1:5] if x > e) for x in values]


@pytest.mark.parametrize("seed", range(40))
def test_rank_formula_matches_edge_binning(seed):
    rng = random.Random(seed)
    n = rng.randint(2, 300)
    values = [rng.randint(0, rng.choice([3, 20, 1000])) for _ in range(n)]
    ranks = {x: 1 + sum(1 for y in values if y < x) for x in set(values)}
    expected = edge_bins(values)
    assert [bin_of_rank(ranks[x], n) for x in values] == expected


@pytest.mark.parametrize("seed", range(40))
def test_thresholds_match_rank_formula(seed):
    rng = random.Random(seed)
    n = rng.randint(2, 300)
    values = [rng.randint(-5, rng.choice([4, 50, 5000])) for _ in range(n)]
    ordered = sorted(values)
    cut = QuintileCut(n, {p: (ordered[p],) for p in needed_positions(n)})
    thresholds = [t[0] for t in cut.thresholds()]
    for x in set(values):
        r = 1 + sum(1 for y in values if y < x)
        assert 1 + sum(1 for t in thresholds if x > t) == bin_of_rank(r, n)


def test_ntile_differs_where_documented():
    # seven distinct values: bins 1 1 2 3 4 5 5, unlike an equal-count split
    assert [bin_of_rank(r, 7) for r in range(1, 8)] == [1, 1, 2, 3, 4, 5, 5]


def test_edges_interpolate_linearly():
    values = list(range(1, 8))  # n = 7
    edges = edges_from_values(7, {p: values[p] for p in needed_positions(7)})
    assert edges == pytest.approx(np.quantile(values, [k / 5 for k in range(6)]).tolist())
    assert [fl for _, fl, _ in edge_positions(7)] == [0, 1, 2, 3, 4, 6]


def test_segment_cells(spark):
    combos = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame([(1, r, f, m) for r, f, m in combos], "g long, r int, f int, m int")
    seg = segment_label(F.col("g"), F.col("r"), F.col("f"), F.col("m"))
    counts = {row[0]: row[1] for row in df.groupBy(seg).count().collect()}
    assert counts == {"Champions": 8, "Potential Loyalists": 12, "Loyalists": 30,
                      "Recent Donors": 30, "High Value Donors": 18, "At-Risk / Lapsed": 18,
                      "Other Donors": 9}


def test_zero_scores_and_null_counts(spark):
    df = spark.createDataFrame([(0, 0), (None, 0), (3, 0), (-1, 0)], "g long, r int")
    master = [row[0] for row in df.select(segment_label(F.col("g"), F.col("r"), F.lit(0), F.lit(0))).collect()]
    profile = [row[0] for row in df.select(segment_label(F.col("g"), F.col("r"), F.lit(0), F.lit(0),
                                                         PROFILE_UNSCORED)).collect()]
    assert master == ["Non-Donor", MASTER_UNSCORED, MASTER_UNSCORED, MASTER_UNSCORED]
    assert profile == ["Non-Donor", "Other Donors", "Other Donors", "Other Donors"]
