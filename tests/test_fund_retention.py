"""Fund-level retention equals its reference SQL on the table with nulls and
repeated keys (sf0.01 runs with the other reference SQL)."""

from pathlib import Path

from donorscope import catalog
from donorscope.plans import gifts

from .compare import assert_same_rows, duckdb_result

SQL = (Path(gifts.__file__).parent / "fund_retention_by_year.sql").read_text()


def test_odd_table_matches_reference_sql(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same_rows(catalog.fund_retention_by_year(spark, odd).toPandas(), duckdb_result(odd, SQL))
