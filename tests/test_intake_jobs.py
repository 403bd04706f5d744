"""Jobs that once counted copies as one line or read a table they do not need."""

import logging

from pyspark.sql import functions as F

from donorscope import catalog
from donorscope.operators.current import current_gifts, distinct_lines


def test_collapsed_lines_keep_their_number(spark, sf001):
    lines = catalog.gifts_table(spark, sf001)
    collapsed = current_gifts(distinct_lines(lines), with_line_count=True)
    assert "copies" not in collapsed.columns
    assert collapsed.agg(F.sum("n_lines")).first()[0] == lines.count()
    assert collapsed.exceptAll(current_gifts(lines, with_line_count=True)).isEmpty()


def test_profile_scores_need_constituents_alone(spark, sf001, tmp_path, caplog):
    spark.read.parquet(f"{sf001}/constituents.parquet").write.parquet(str(tmp_path / "constituents.parquet"))
    with caplog.at_level(logging.INFO, logger="donorscope.catalog"):
        alone = catalog.rfm_profile(spark, str(tmp_path))
    expected = catalog.undated_donor_count(spark, sf001).first()["profile_undated"]
    assert f"{expected} donors have no usable last gift date" in caplog.text
    assert alone.exceptAll(catalog.rfm_profile(spark, sf001)).isEmpty()
