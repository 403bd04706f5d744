"""Active donors over trailing twelve months: gaps, odd lines, and how much the query spreads out."""

import datetime as dt
from decimal import Decimal

from donorscope import catalog
from donorscope.plans.gifts import rolling_12m_donors

from .compare import assert_same_rows, duckdb_result
from .test_reference_sql import SQL


def gift_lines(spark, rows):
    """Made-up gift lines (gift, donor, month, amount, day of posting)."""
    return spark.createDataFrame(
        [(gift, donor, month and dt.date.fromisoformat(f"{month}-15"), amount and Decimal(amount), dt.datetime(2025, 1, posted))
         for gift, donor, month, amount, posted in rows],
        "GIFT_ID long, CONSTITUENT_ID long, GIFT_DATE date, GIFT_AMOUNT decimal(18,2), ENTERED_AT timestamp")


def test_donors_stay_active_for_twelve_months(spark):
    lines = gift_lines(spark, [
        (1, 1, "2020-01", "5", 1), (1, 1, "2020-01", "5", 1), (2, 1, "2020-01", "2", 1), (3, 1, "2020-12", "3", 1),
        (4, 2, "2021-01", "1", 1), (5, 3, "2020-02", "9", 1), (5, 3, "2020-03", "4", 2), (6, 3, "2021-03", "4", 1),
        (7, 4, "2021-12", "8", 1),
        (8, None, "2020-05", "5", 1), (9, 5, None, "5", 1), (10, 5, "2020-06", None, 1), (11, 5, "2020-07", "0", 1),
        (12, 5, "2020-08", "-5", 1)])
    assert sorted((r.month, r.donors_in_month, r.active_12m, int(r.amount_12m)) for r in rolling_12m_donors(lines).collect()) == [
        ("2020-01", 1, 1, 7), ("2020-03", 1, 2, 11), ("2020-12", 1, 2, 14), ("2021-01", 1, 3, 8), ("2021-03", 1, 3, 8),
        ("2021-12", 1, 3, 13)]
    assert rolling_12m_donors(lines.limit(0)).collect() == []


def test_odd_table_matches_reference_sql(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same_rows(catalog.rolling_12m_donors(spark, odd).toPandas(), duckdb_result(odd, SQL["rolling_12m_donors"]))


def test_only_counts_spread_over_the_months(spark):
    """Donors are counted before their months are spread, so no task holds twelve rows for each of them."""
    lines = gift_lines(spark, [(1, 1, "2020-01", "5", 1)])
    plan = rolling_12m_donors(lines)._jdf.queryExecution().executedPlan().toString()
    assert "CONSTITUENT_ID" not in plan[:plan.index("Generate explode")]
