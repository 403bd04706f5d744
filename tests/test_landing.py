"""Streams over a table whose lines lie in its files in any order."""

import pytest
from pyspark.sql import functions as F

from donorscope import catalog
from donorscope.reference import reference_sql
from donorscope.streaming import gift_stream
from donorscope.streaming.landing import land_growing_slices, land_in_posting_order
from donorscope.streaming.state import BatchLog

from .compare import assert_same_rows, duckdb_result


@pytest.fixture(scope="module")
def hashed(spark, sf001, tmp_path_factory):
    """The gift lines of a folder dealt over four files by key."""
    path = str(tmp_path_factory.mktemp("hashed"))
    catalog.gifts_table(spark, sf001).repartition(4, "GIFT_ID").write.parquet(f"{path}/gifts.parquet")
    return path


def test_files_follow_posting_order(spark, hashed, tmp_path):
    lines, folder = catalog.gifts_table(spark, hashed), str(tmp_path / "lines")
    land_in_posting_order(lines.where("ENTERED_AT < '2023-01-01'"), folder, lines_per_file=500)
    land_in_posting_order(lines, folder, lines_per_file=500)
    land_in_posting_order(lines, folder, lines_per_file=500)
    landed = spark.read.parquet(folder)
    assert landed.count() == lines.count() and landed.exceptAll(lines).isEmpty()
    spans = (landed.groupBy(F.col("_metadata.file_modification_time").alias("written"), "_metadata.file_name")
             .agg(F.min("ENTERED_AT").alias("first"), F.max("ENTERED_AT").alias("last")).orderBy("written").collect())
    assert len(spans) >= 6 and all(a["last"] < b["first"] for a, b in zip(spans, spans[1:]))


def test_new_donors_are_announced_by_their_first_line(spark, sf001, hashed, tmp_path):
    folder = str(tmp_path / "lines")
    land_in_posting_order(catalog.gifts_table(spark, hashed), folder, lines_per_file=700)
    got = gift_stream.NewDonorStream(str(tmp_path / "job")).run_available(gift_stream.gift_line_stream(spark, folder, 1))
    assert_same_rows(got.toPandas(), duckdb_result(sf001, reference_sql()["new_donor_stream"]))


def test_an_early_batch_too_small_to_score_is_no_failure(spark, sf001, hashed, tmp_path):
    lines, folder = catalog.gifts_table(spark, hashed), str(tmp_path / "lines")
    first = lines.orderBy("ENTERED_AT", "GIFT_ID").limit(1)
    job = gift_stream.IncrementalMaster(str(tmp_path / "job"), catalog.constituents_table(spark, sf001)
                                        .withColumn("TOTAL_GIFTS", F.lit(None).cast("bigint")))
    for part in (first, lines):
        land_in_posting_order(part, folder)
        found = job.run_available(gift_stream.gift_line_stream(spark, folder, 1)) if part is lines else job.start(
            gift_stream.gift_line_stream(spark, folder, 1)).awaitTermination()
    assert found.where("R_Score > 0").count() > 2


def test_slices_grow_with_the_lines_before_them(spark, hashed, tmp_path):
    """A stream that rewrites its state with every slice does so a few times only, however long the table."""
    lines, landed = catalog.gifts_table(spark, hashed), BatchLog(str(tmp_path / "slices"))
    early = lines.where("ENTERED_AT < '2018-01-01'")
    assert list(land_growing_slices(early, landed, first=50)) == landed.batches(spark)
    before = landed.batches(spark)
    assert next(land_growing_slices(lines, landed, first=50)) == before[-1]
    list(land_growing_slices(lines, landed, first=50))
    assert list(land_growing_slices(lines, landed, first=50)) == landed.batches(spark)[-1:]
    slices = [spark.read.parquet(landed.path(i)).agg(F.count("*"), F.min("ENTERED_AT"), F.max("ENTERED_AT")).first()
              for i in landed.batches(spark)]
    assert 4 <= len(slices) <= 8 and sum(s[0] for s in slices) == lines.count()
    assert all(a[2] < b[1] for a, b in zip(slices, slices[1:]))
    assert spark.read.parquet(*map(landed.path, landed.batches(spark))).exceptAll(lines).isEmpty()
