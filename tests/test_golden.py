"""Fourteen hand-made constituents scored by both jobs (as_of 2002-01-01).

The rows are made up for the test; each exercises one rule or edge case.
"""

import pytest

from donorscope.plans import rfm
from donorscope.sources.tables import CONSTITUENTS_SCHEMA, GIFT_SUMMARY_SCHEMA

AS_OF = "2002-01-01 00:00:00"

# id, total gifts, amount, last gift date, transaction-system last gift date
CONSTITUENTS = [
    (1, 9, 900.0, "2001-12-01", "2001-12-20"),
    (2, 8, 80.0, "2001-12-10", None),
    (3, 7, 700.0, "1999-01-01", None),
    (4, 1, 20.0, "2001-11-01", None),
    (5, 1, 5000.0, "2000-06-01", None),
    (6, 1, 10.0, "1998-01-01", None),
    (7, 2, 50.0, "2001-03-01", None),
    (8, 2, None, "2000-01-01", None),
    (9, 3, 100.0, "2001-01-01", None),
    (10, 0, 0.0, None, None),
    (11, 2, 60.0, "unknown", None),
    (12, None, 40.0, "2001-05-01", None),
    (13, 0, 0.0, None, None),
    (14, 4, 300.0, None, "2001-06-01"),
]
SUMMARY = [(6, 6, "2001-12-25", None), (9, None, "unknown", None),
           (13, 2, "2001-02-01", None), (99, 5, "2001-01-01", None)]

PROFILE = {1: (5, 5, 5, "Champions"), 2: (5, 5, 2, "Potential Loyalists"), 3: (1, 4, 4, "Loyalists"),
           4: (4, 1, 1, "Recent Donors"), 5: (2, 1, 5, "High Value Donors"),
           6: (1, 2, 1, "At-Risk / Lapsed"), 7: (3, 2, 2, "Other Donors"),
           8: (2, 3, 0, "At-Risk / Lapsed"), 9: (3, 3, 3, "Other Donors"), 10: (0, 0, 0, "Non-Donor"),
           11: (0, 0, 0, "Other Donors"), 12: (0, 0, 0, "Other Donors"), 13: (0, 0, 0, "Non-Donor"),
           14: (4, 4, 4, "Champions")}
MASTER = {1: (4, 5, 5, "Champions"), 2: (5, 5, 3, "Potential Loyalists"), 3: (1, 4, 4, "Loyalists"),
          4: (4, 1, 2, "Recent Donors"), 5: (2, 1, 5, "High Value Donors"),
          6: (5, 4, 1, "Potential Loyalists"), 7: (3, 2, 2, "Other Donors"),
          8: (1, 2, 0, "At-Risk / Lapsed"), 9: (2, 3, 4, "High Value Donors"), 10: (0, 0, 0, "Non-Donor"),
          11: (0, 0, 0, "Other Donors (Date Missing)"), 12: (0, 0, 0, "Other Donors (Date Missing)"),
          13: (3, 3, 1, "Other Donors"), 14: (0, 0, 0, "Other Donors (Date Missing)")}


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, None, None, None, g, a, None, d, t) for i, g, a, d, t in CONSTITUENTS]
    constituents = spark.createDataFrame(rows, CONSTITUENTS_SCHEMA)
    summary = spark.createDataFrame(SUMMARY, GIFT_SUMMARY_SCHEMA)
    return constituents, summary


def _scores(df):
    return {r["CONSTITUENT_ID"]: (r["R_Score"], r["F_Score"], r["M_Score"], r["RFM_Segment"])
            for r in df.collect()}


def test_profile_job(tables):
    constituents, _ = tables
    assert _scores(rfm.rfm_profile(constituents, AS_OF)) == PROFILE


def test_master_job(tables):
    constituents, summary = tables
    out = rfm.rfm_master(constituents, summary, AS_OF)
    assert _scores(out) == MASTER
    assert out.count() == 14  # key 99 of the summary does not reach the output
    sums = {r["CONSTITUENT_ID"]: r["RFM_Score_Sum"] for r in out.collect()}
    assert all(sums[k] == sum(MASTER[k][:3]) for k in MASTER)


def test_many_partitions_give_same_scores(tables):
    constituents, summary = tables
    out = rfm.rfm_master(constituents, summary, AS_OF, num_partitions=12)
    assert _scores(out) == MASTER
