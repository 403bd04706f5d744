"""Failure conditions and odd inputs of the scoring jobs."""

import pytest
from pyspark.sql import functions as F

from donorscope.functions.dates import parse_date_text, recency_days
from donorscope.plans import rfm
from donorscope.sources.tables import (CONSTITUENTS_SCHEMA, GIFT_SUMMARY_SCHEMA, InvalidKeyError,
                                       require_unique_keys)

AS_OF = "2026-01-01 00:00:00"


def constituents(spark, rows):
    return spark.createDataFrame([(i, None, None, None, g, a, None, d, None) for i, g, a, d in rows],
                                 CONSTITUENTS_SCHEMA)


def no_summary(spark):
    return spark.createDataFrame([], GIFT_SUMMARY_SCHEMA)


def test_fewer_than_two_donors_fail(spark):
    df = constituents(spark, [(1, 3, 10.0, "2024-01-01"), (2, 0, 0.0, None)])
    with pytest.raises(rfm.ScoringError, match="two scored donors"):
        rfm.rfm_master(df, no_summary(spark), AS_OF)


def test_repeated_edges_fail_unless_allowed(spark):
    rows = [(i, 1 + i, 10.0 * (i + 1), "2024-01-01" if i < 8 else "2023-01-01") for i in range(10)]
    df = constituents(spark, rows)
    with pytest.raises(rfm.ScoringError, match="recency"):
        rfm.rfm_master(df, no_summary(spark), AS_OF)
    out = rfm.rfm_master(df, no_summary(spark), AS_OF, allow_repeated_edges=True)
    assert {r["R_Score"] for r in out.collect()} <= {1, 2, 3, 4, 5}


def test_nan_and_null_amounts_get_no_monetary_score(spark):
    rows = [(1, 1, float("nan"), "2024-01-01"), (2, 2, None, "2023-01-01"), (3, 3, 5.0, "2022-01-01"),
            (4, 4, 7.0, "2021-01-01"), (5, 5, 9.0, "2020-06-01")]
    out = {r["CONSTITUENT_ID"]: r for r in rfm.rfm_master(constituents(spark, rows), no_summary(spark), AS_OF).collect()}
    assert out[1]["M_Score"] == 0 and out[2]["M_Score"] == 0
    assert out[1]["R_Score"] > 0 and out[1]["RFM_Score_Sum"] == out[1]["R_Score"] + out[1]["F_Score"]


def test_null_and_negative_counts_are_unscored_not_non_donors(spark):
    rows = [(1, None, 5.0, "2024-01-01"), (2, -2, 5.0, "2024-01-01"), (3, 1, 1.0, "2023-01-01"),
            (4, 2, 2.0, "2022-01-01"), (5, 3, 3.0, "2021-01-01")]
    out = {r["CONSTITUENT_ID"]: r["RFM_Segment"] for r in
           rfm.rfm_master(constituents(spark, rows), no_summary(spark), AS_OF).collect()}
    assert out[1] == out[2] == "Other Donors (Date Missing)"


def test_repeated_or_null_keys_rejected(spark):
    df = constituents(spark, [(1, 1, 1.0, None), (1, 2, 2.0, None)])
    with pytest.raises(InvalidKeyError):
        require_unique_keys({"constituents": df})
    df = constituents(spark, [(None, 1, 1.0, None), (2, 2, 2.0, None)])
    with pytest.raises(InvalidKeyError):
        require_unique_keys({"constituents": df})


def test_date_text_and_recency(spark):
    texts = [" 2023-02-28 ", "2023-02-30", "2023-07-27 10:11:12", "0000-00-00", "07/27/2023", "TBD", "",
             "\t2024-01-01\n", "2045-06-01"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    parsed = df.select(parse_date_text("s").alias("d"))
    got = [r["d"] for r in parsed.collect()]
    assert [g is not None for g in got] == [True, False, True, False, False, False, False, True, True]
    rec = parsed.select(recency_days(F.col("d"), AS_OF).alias("r")).collect()
    assert rec[2]["r"] == 888  # 2023-07-27 10:11:12 to 2026-01-01: 888.57 days, floored
    assert rec[8]["r"] < 0
