"""Approximate answers stay within their stated bounds; per-type scores and the
year-end history agree with brute-force versions computed in pandas."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from donorscope import catalog
from donorscope.functions.scoring import bin_of_rank
from donorscope.plans import history


def _master_population(spark, data):
    reconciled = catalog.master_table(spark, data).filter(
        (F.col("TOTAL_GIFTS") > 0) & F.col("LAST_GIFT_DATE").isNotNull())
    return reconciled.toPandas()


def test_heavy_hitters_match_exact_counts(spark, sf01):
    lines = catalog.gifts_table(spark, sf01).filter(F.col("CONSTITUENT_ID").isNotNull())
    exact = lines.groupBy("CONSTITUENT_ID").count().toPandas().set_index("CONSTITUENT_ID")["count"]
    total = int(exact.sum())
    got = catalog.heavy_hitter_donors(spark, sf01).toPandas().set_index("CONSTITUENT_ID")["lines"]
    assert set(exact[exact >= 0.01 * total].index) <= set(got.index)
    assert (exact.loc[got.index] >= 0.009 * total).all()
    assert ((exact.loc[got.index] - got).abs() <= 0.001 * total).all()


def test_approx_donors_by_month_within_two_percent(spark, sf01):
    lines = catalog.gifts_table(spark, sf01).filter(
        F.col("CONSTITUENT_ID").isNotNull() & F.col("GIFT_DATE").isNotNull())
    exact = (lines.groupBy(F.date_format("GIFT_DATE", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("CONSTITUENT_ID").alias("exact")).toPandas())
    got = catalog.approx_donors_by_month(spark, sf01).toPandas()
    both = exact.merge(got, on="month", how="outer")
    assert len(both) == len(exact) == len(got)
    err = (both["donors"] - both["exact"]).abs()
    assert ((err <= 0.02 * both["exact"]) | ((both["exact"] < 50) & (err <= 1))).all()


def _within(values: np.ndarray, edge: float, position: float, slack: float) -> bool:
    lowest = int(np.searchsorted(values, edge, side="left")) + 1
    highest = int(np.searchsorted(values, edge, side="right"))
    return highest >= 1 and lowest - 1 <= position + slack and highest - 1 >= position - slack


def test_approx_quantile_edges_rank_error(spark, sf01):
    pop = _master_population(spark, sf01)
    as_of = pd.Timestamp("2026-01-01")
    recency = np.sort(np.floor((as_of - pop["LAST_GIFT_DATE"]).dt.total_seconds() / 86400).to_numpy())
    amounts = pop["TOTAL_GIFT_AMOUNT"].dropna().to_numpy()
    amounts = np.sort(amounts[~np.isnan(amounts)])
    got = catalog.approx_quantile_edges(spark, sf01).toPandas()
    for metric, values in (("recency", recency), ("monetary", amounts)):
        rows = got[got.metric == metric].sort_values("k")
        m = len(values)
        assert (rows.n_values == m).all()
        assert rows.edge.is_monotonic_increasing
        for k, edge in zip(rows.k, rows.edge):
            assert _within(values, edge, (m - 1) * k / 5, 0.001 * m), (metric, k, edge)


def test_approx_median_gift_by_fund_rank_error(spark, sf01):
    cur = catalog.gift_intake_current(spark, sf01).filter(F.col("GIFT_AMOUNT") > 0) \
        .select("FUND_CODE", F.col("GIFT_AMOUNT").cast("double").alias("a")).toPandas()
    got = catalog.approx_median_gift_by_fund(spark, sf01).toPandas()
    assert set(got.FUND_CODE) == set(cur.FUND_CODE)
    for row in got.itertuples():
        values = np.sort(cur.loc[cur.FUND_CODE == row.FUND_CODE, "a"].to_numpy())
        m = len(values)
        assert row.gifts == m
        assert _within(values, float(row.median_gift), (m - 1) / 2, 0.01 * m)


def test_approx_scores_close_to_exact(spark, sf01):
    exact = catalog.rfm_scores(spark, sf01).toPandas().set_index("CONSTITUENT_ID").sort_index()
    approx = catalog.approx_rfm_scores(spark, sf01).toPandas().set_index("CONSTITUENT_ID").sort_index()
    assert exact.index.equals(approx.index)
    assert (exact.RECENCY == approx.RECENCY).all()
    assert (exact.F_Score == approx.F_Score).all()
    for score in ("R_Score", "M_Score"):
        assert ((exact[score] - approx[score]).abs() <= 1).all()
        assert (exact[score] != approx[score]).mean() < 0.01


def _brute_force_scores(group: pd.DataFrame) -> pd.DataFrame | None:
    n = len(group)
    amounts = group["TOTAL_GIFT_AMOUNT"].where(~group["TOTAL_GIFT_AMOUNT"].isna())
    valid = amounts.dropna()
    if n < 2 or len(valid) < 2:
        return None
    for values in (group["RECENCY"], valid):
        edges = np.quantile(np.sort(values.to_numpy(dtype=float)), np.linspace(0, 1, 6))
        if len(np.unique(edges)) < 6:
            return None
    r_rank = group["RECENCY"].rank(method="min").astype(int)
    f_rank = group.sort_values(["TOTAL_GIFTS", "CONSTITUENT_ID"]).assign(
        _r=np.arange(1, n + 1))["_r"].reindex(group.index)
    m_rank = valid.rank(method="min").astype(int)
    return pd.DataFrame({
        "CONSTITUENT_ID": group["CONSTITUENT_ID"],
        "R_Score": [6 - bin_of_rank(r, n) for r in r_rank],
        "F_Score": [bin_of_rank(r, n) for r in f_rank],
        "M_Score": [bin_of_rank(int(m_rank[i]), len(valid)) if i in m_rank.index else 0
                    for i in group.index]})


def test_scores_by_type_equal_brute_force(spark, sf01):
    pop = _master_population(spark, sf01)
    pop["RECENCY"] = np.floor((pd.Timestamp("2026-01-01") - pop["LAST_GIFT_DATE"]).dt.total_seconds() / 86400)
    pop["group"] = pop["CONSTITUENT_TYPE"].str.strip().str.lower().fillna("\0")
    parts = [_brute_force_scores(g) for _, g in pop.groupby("group")]
    want = pd.concat([p for p in parts if p is not None]).set_index("CONSTITUENT_ID").sort_index()
    got = catalog.rfm_scores_by_type(spark, sf01).toPandas().set_index("CONSTITUENT_ID").sort_index()
    assert got.index.equals(want.index)
    for score in ("R_Score", "F_Score", "M_Score"):
        assert (got[score] == want[score]).all(), score


def test_history_matches_year_end_runs(spark, sf01):
    hist = catalog.segment_history(spark, sf01).toPandas()
    assert not hist.duplicated(["CONSTITUENT_ID", "valid_from"]).any()
    assert (hist.is_current == hist.valid_to.isna()).all()
    assert hist.groupby("CONSTITUENT_ID").is_current.sum().eq(1).all()
    migration = catalog.segment_migration(spark, sf01).toPandas()
    end = dt.date(2025, 12, 31)
    current = hist[hist.is_current].set_index("CONSTITUENT_ID").RFM_Segment
    assert migration.groupby("to_segment").constituents.sum().sort_index().equals(
        current.value_counts().sort_index().rename_axis("to_segment").rename("constituents"))
    start = dt.date(2024, 12, 31)
    at_start = hist[(hist.valid_from <= start) & (hist.valid_to.isna() | (hist.valid_to > start))]
    assert migration.groupby("from_segment").constituents.sum().sort_index().equals(
        at_start.RFM_Segment.value_counts().sort_index().rename_axis("from_segment").rename("constituents"))
    assert hist.valid_from.max() <= end


def test_reapplying_a_run_changes_nothing(spark):
    runs = {
        dt.date(2023, 12, 31): [(1, "A"), (2, "B")],
        dt.date(2024, 12, 31): [(1, "A"), (2, "C"), (3, "A")],
    }
    hist = spark.createDataFrame([], history.HISTORY_SCHEMA)
    applied = None
    for cutoff, rows in runs.items():
        seg = spark.createDataFrame(rows, "CONSTITUENT_ID bigint, RFM_Segment string")
        hist = history.apply_run(hist, seg, cutoff, applied)
        applied = cutoff
    again = history.apply_run(hist, spark.createDataFrame(runs[dt.date(2024, 12, 31)],
                                                          "CONSTITUENT_ID bigint, RFM_Segment string"),
                              dt.date(2024, 12, 31), applied)
    got = sorted(map(tuple, again.collect()))
    assert got == sorted(map(tuple, hist.collect()))
    assert got == [(1, "A", dt.date(2023, 12, 31), None, True),
                   (2, "B", dt.date(2023, 12, 31), dt.date(2024, 12, 31), False),
                   (2, "C", dt.date(2024, 12, 31), None, True),
                   (3, "A", dt.date(2024, 12, 31), None, True)]


@pytest.mark.parametrize("fraction", [0.5])
def test_sampled_segment_sizes_close(spark, sf01, fraction):
    exact = catalog.segment_size_report(spark, sf01).toPandas().set_index("RFM_Segment")["count"]
    got = catalog.approx_segment_sizes(spark, sf01, fraction).toPandas().set_index("RFM_Segment")
    assert set(got.index) <= set(exact.index)
    assert (got.sampled <= exact.loc[got.index]).all()
    big = exact[exact >= 1000].index
    assert ((got.loc[big, "estimate"] - exact.loc[big]).abs() <= 0.15 * exact.loc[big]).all()


def test_history_goes_on_where_it_stopped(spark, sf001, tmp_path):
    constituents, lines = catalog.constituents_table(spark, sf001), catalog.gifts_table(spark, sf001)
    cutoffs = history.year_ends(2022, 2024)
    whole = history.segment_history(spark, constituents, lines, str(tmp_path / "whole"), cutoffs)
    for some in (cutoffs[:2], cutoffs[:2], cutoffs):
        parts = history.segment_history(spark, constituents, lines, str(tmp_path / "parts"), some)
    assert parts.exceptAll(whole).isEmpty() and parts.count() == whole.count()
    before = sorted(p.stat().st_mtime_ns for p in (tmp_path / "parts").rglob("*.parquet"))
    history.segment_history(spark, constituents, lines, str(tmp_path / "parts"), cutoffs)
    assert before == sorted(p.stat().st_mtime_ns for p in (tmp_path / "parts").rglob("*.parquet"))
