"""Published outputs: each run replaces the one before, and failed ones change nothing."""

import pytest

from donorscope import catalog
from donorscope.plans import gifts
from donorscope.sources.sinks import Version, latest_version, publish, published
from donorscope.sources.tables import GIFTS_SCHEMA


def test_a_run_replaces_the_one_before(spark, tmp_path):
    folder = str(tmp_path / "out")
    assert published(spark, folder) is None
    first = publish(spark.range(3).toDF("n"), folder)
    second = publish(spark.range(5).toDF("n"), folder)
    assert published(spark, folder).count() == 5
    assert first.count() == 3 and second.count() == 5  # tables returned before stay readable
    publish(spark.range(7).toDF("n"), folder)
    assert len([p for p in (tmp_path / "out").iterdir() if p.name.startswith("version-")]) == 2


def test_a_failed_run_changes_nothing(spark, tmp_path):
    folder = str(tmp_path / "out")
    publish(spark.range(3).toDF("n"), folder)
    before = latest_version(spark, folder)
    with pytest.raises(RuntimeError), Version(spark, folder) as version:
        version.write("table", spark.range(9).toDF("n"))
        raise RuntimeError("the second table fails")
    assert latest_version(spark, folder) == before and published(spark, folder).count() == 3


def test_jobs_write_where_they_are_told(spark, sf001, tmp_path):
    folder = str(tmp_path / "master")
    returned = catalog.rfm_master(spark, sf001, output=folder)
    assert published(spark, folder).exceptAll(returned).isEmpty()


def test_gift_lines_merge_into_the_current_table(spark, sf001, tmp_path):
    """Two intakes, the first of them run twice, give the table of all lines at once."""
    lines = catalog.gifts_table(spark, sf001)
    for name, part in (("a", lines.where("GIFT_ID % 3 < 2")), ("b", lines.where("GIFT_ID % 3 > 0 or ENTERED_AT > '2024-01-01'"))):
        part.write.parquet(str(tmp_path / name / "gifts.parquet"))
    folder = str(tmp_path / "current")
    for name in ("a", "a", "b"):
        merged = catalog.gift_intake_current(spark, str(tmp_path / name), output=folder)
    whole = gifts.gift_intake_current(lines)
    assert merged.count() == whole.count() and merged.select(whole.columns).exceptAll(whole).isEmpty()
    assert merged.select(*GIFTS_SCHEMA.names).count() == published(spark, folder, "gifts").count()
