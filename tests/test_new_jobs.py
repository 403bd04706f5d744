"""Cleaning, back-testing and portfolios on small made-up tables and whole ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from donorscope import catalog
from donorscope.plans.backtest import segments_known_at
from donorscope.plans.cleaning import constituents_merge_clean
from donorscope.plans.matching import name_match_groups
from donorscope.plans.portfolios import fundraiser_portfolios
from donorscope.sources.tables import CONSTITUENTS_SCHEMA, GIFTS_SCHEMA


def test_cleaning(spark):
    rows = [(1, "  Ann \t B  ", "HOUSEHOLD ", " ny", 1, float("nan"), "03/07/2020", " 2021-02-03 04:05:06", "x"),
            (2, "　", "Trust  fund", "", -1, None, "2021-02-30", "13/13/2020", "2020-01-01"),
            (3, None, None, None, None, 5.0, None, "unknown", None)]
    gifts = spark.createDataFrame([(1, 1, dt.date(2022, 1, 1)), (1, 1, dt.date(2021, 1, 1)), (2, 3, None)],
                                  "GIFT_ID long, CONSTITUENT_ID long, GIFT_DATE date").withColumn(
        "ENTERED_AT", F.when(F.col("GIFT_DATE") == "2021-01-01", F.timestamp_seconds(F.lit(9))).otherwise(F.timestamp_seconds(F.lit(1))))
    cleaned = constituents_merge_clean(spark.createDataFrame(rows, CONSTITUENTS_SCHEMA), gifts)
    assert {tuple(r) for r in cleaned.collect()} == {
        (1, "Ann B", "Household", "NY", 1, None, "2020-03-07 00:00:00", "2021-02-03 04:05:06", "2021-01-01 00:00:00"),
        (2, None, "Trust fund", None, -1, None, None, None, None), (3, None, None, None, None, 5.0, None, None, None)}
    again = constituents_merge_clean(cleaned, gifts)
    assert again.exceptAll(cleaned).isEmpty() and again.count() == 3


def test_later_lines_never_change_a_segment(spark, sf001):
    lines = catalog.gifts_table(spark, sf001)
    cutoff = dt.date(2024, 1, 1)
    before = segments_known_at(lines, cutoff)
    corrected = lines.where("ENTERED_AT < '2024-01-01'").withColumns(
        {"GIFT_AMOUNT": (F.col("GIFT_AMOUNT") * 0 + 99999).cast("decimal(18,2)"), "ENTERED_AT": F.timestamp_seconds(F.lit(1_800_000_000))})
    after = segments_known_at(lines.unionByName(corrected).select(*GIFTS_SCHEMA.names), cutoff)
    assert before.exceptAll(after).isEmpty() and before.count() == after.count() > 0


@pytest.mark.parametrize("seed", [1, 2])
def test_portfolios_are_even(spark, sf01, seed):
    master = catalog.rfm_master(spark, sf01)
    odd = spark.createDataFrame(  # a segment of odd size, with missing and negative amounts
        [(-i, "Few", v) for i, v in enumerate([None, float("nan"), -50.0, 3.0, 3.0, 900.0, 20.0], 1)] + [(-99, "One", 7.0)],
        "CONSTITUENT_ID long, RFM_Segment string, TOTAL_GIFT_AMOUNT double")
    table = master.select(odd.columns).unionByName(odd)
    found = fundraiser_portfolios(table.orderBy(F.rand(seed))).toPandas()
    value = found.TOTAL_GIFT_AMOUNT.fillna(0)
    for _, part in found.assign(value=value).groupby("RFM_Segment"):
        one, two = (part[part.portfolio == p] for p in (1, 2))
        assert abs(len(one) - len(two)) <= 1 and set(part.portfolio) <= {1, 2}
        assert abs(one.value.sum() - two.value.sum()) <= max(0, part.value.max()) - min(0, part.value.min()) + 1e-6
    assert set(found.RFM_Segment).isdisjoint({"Non-Donor", "Other Donors (Date Missing)"})
    assert found.CONSTITUENT_ID.is_unique and len(found) == table.where(
        "RFM_Segment not in ('Non-Donor', 'Other Donors (Date Missing)')").count()
    again = fundraiser_portfolios(table).toPandas()
    assert set(zip(found.CONSTITUENT_ID, found.portfolio)) == set(zip(again.CONSTITUENT_ID, again.portfolio))


def test_names_match_without_case_spacing_and_accents(spark):
    rows = [(5, "José  GARCÍA ", "ny"), (3, "jose garcia", " NY"), (4, "Jose Garcia", "NJ"), (6, "Straße", "ny"),
            (7, "STRASSE", "NY"), (8, None, "NY"), (9, "jose garcia", None)]
    table = spark.createDataFrame(rows, "CONSTITUENT_ID long, NAME string, STATE string")
    assert {tuple(r) for r in name_match_groups(table).collect()} == {
        (3, 3, 2, "jose garcia"), (5, 3, 2, "jose garcia"), (6, 6, 2, "strasse"), (7, 6, 2, "strasse")}
