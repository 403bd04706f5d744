"""Campaign response per master segment equals its reference SQL on a table with nulls and repeated keys."""

from donorscope import catalog
from donorscope.reference import reference_sql

from .compare import assert_same_rows, duckdb_result


def test_matches_reference_sql(spark, data_root):
    data = f"{data_root}/odd"
    got = catalog.campaign_response_by_segment(spark, data).toPandas()
    assert_same_rows(got, duckdb_result(data, reference_sql()["campaign_response_by_segment"]))
    assert got.groupby(["CAMPAIGN_CODE", "RFM_Segment"]).size().max() == 1
