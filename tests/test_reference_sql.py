"""Each query with a reference .sql beside its code equals that SQL run in DuckDB."""

import pytest

from donorscope import catalog
from donorscope.reference import reference_sql

from .compare import assert_same_rows, duckdb_result

SQL = reference_sql()


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, sf01, name):
    got = getattr(catalog, name)(spark, sf01).toPandas()
    assert_same_rows(got, duckdb_result(sf01, SQL[name]))


@pytest.mark.parametrize("name,first,last", [("segment_size_report", "count", "RFM_Segment"),
                                             ("actionable_segment_report", "RFM_Segment", "Size")])
def test_reports_are_in_order(spark, sf01, name, first, last):
    got = getattr(catalog, name)(spark, sf01).toPandas()
    assert got.equals(got.sort_values([first, last], ascending=[first != "count", True]).reset_index(drop=True))
