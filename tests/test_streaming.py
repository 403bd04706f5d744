"""Streaming jobs: many small batches, a stop and restart, and a replayed batch
all end in the same tables as one pass of the matching batch query."""

import tempfile
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from donorscope import catalog
from donorscope.plans import gifts as gift_plans
from donorscope.plans import rfm
from donorscope.sources.tables import read_constituents, read_gifts
from donorscope.streaming import gift_stream

from .compare import assert_same_rows, duckdb_result

SQL_DIR = Path(gift_stream.__file__).parent


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def land_in_order(table_path: str, pieces: int) -> tuple[str, list[str]]:
    """Write the gift lines sorted by ENTERED_AT as ``pieces`` files, one after the
    other (so file times follow posting order). Row-count cuts let copies of a
    line fall into neighbouring files."""
    table = pq.read_table(table_path).sort_by([("ENTERED_AT", "ascending"), ("GIFT_ID", "ascending")])
    landing = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    files = []
    cuts = np.linspace(0, table.num_rows, pieces + 1).astype(int)
    for i, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
        path = f"{landing}/lines-{i:04d}.parquet"
        files.append((path, table.slice(lo, hi - lo)))
    return landing, files


def run_with_restart(spark, job_factory, table_path: str, pieces: int = 5):
    """Land the first part, run; land the rest, restart with the same folder and
    a different batch size; return the final job."""
    landing, files = land_in_order(table_path, pieces)
    folder = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    half = pieces // 2
    for path, part in files[:half]:
        pq.write_table(part, path)
        time.sleep(0.02)
    job_factory(folder).run_available(gift_stream.gift_line_stream(spark, landing, files_per_batch=1))
    for path, part in files[half:]:
        pq.write_table(part, path)
        time.sleep(0.02)
    job = job_factory(folder)
    job.run_available(gift_stream.gift_line_stream(spark, landing, files_per_batch=2))
    return job


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def gifts_file(data_dir: str) -> str:
    return f"{data_dir}/gifts.parquet"


def test_current_gifts_stream(spark, data_dir):
    job = run_with_restart(spark, gift_stream.CurrentGiftStream, gifts_file(data_dir))
    want = gift_plans.gift_intake_current(read_gifts(spark, gifts_file(data_dir)))
    got = job.result(spark)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_totals_and_quarantine(spark, data_dir):
    job = run_with_restart(spark, gift_stream.DailyTotalsStream, gifts_file(data_dir))
    assert_same_rows(job.result(spark).toPandas(), duckdb_result(data_dir, sql("gift_stream_daily_totals")))
    assert_same_rows(job.late_lines(spark).toPandas(), duckdb_result(data_dir, sql("late_gift_quarantine")))
    closed = job.closed_days(spark)
    assert closed.groupBy("GIFT_DATE").count().filter("count > 1").count() == 0
    assert closed.join(job.result(spark), "GIFT_DATE", "left_anti").count() == 0
    # Every day the final watermark has passed is closed, whatever the batching.
    want_days = pd.to_datetime(duckdb_result(data_dir, sql("closed_daily_totals"))["GIFT_DATE"])
    got_days = pd.to_datetime(closed.select("GIFT_DATE").toPandas()["GIFT_DATE"])
    assert sorted(got_days) == sorted(want_days)


def test_first_line_streams(spark, data_dir):
    for factory, name in [(gift_stream.NewDonorStream, "new_donor_stream"),
                          (gift_stream.LargeGiftAlerts, "large_gift_alerts")]:
        job = run_with_restart(spark, factory, gifts_file(data_dir))
        assert_same_rows(job.result(spark).toPandas(), duckdb_result(data_dir, sql(name)))


def test_large_gift_alerts_lower_threshold(spark, data_dir):
    """With a threshold the data reaches, the alert keeps its earliest qualifying line."""
    job = run_with_restart(spark, lambda folder: gift_stream.LargeGiftAlerts(folder, threshold=500),
                           gifts_file(data_dir))
    want = duckdb_result(data_dir, sql("large_gift_alerts").replace("10000.00", "500.00"))
    assert len(want) > 0
    assert_same_rows(job.result(spark).toPandas(), want)


def test_hourly_counts_stream(spark, data_dir):
    job = run_with_restart(spark, gift_stream.HourlyPostingCounts, gifts_file(data_dir))
    assert_same_rows(job.result(spark).toPandas(), duckdb_result(data_dir, sql("hourly_posting_counts")))


def test_incremental_master_matches_full_chain(spark, data_dir):
    constituents = read_constituents(spark, f"{data_dir}/constituents.parquet")
    job = run_with_restart(spark, lambda folder: gift_stream.IncrementalMaster(folder, constituents),
                           gifts_file(data_dir))
    summary = gift_plans.gift_summary_from_gifts(read_gifts(spark, gifts_file(data_dir)))
    want = rfm.rfm_master(constituents, summary)
    got = job.result(spark)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_replayed_batch_changes_nothing(spark, sf001):
    """Spark may run a batch again after a failure; each job's tables stay the same."""
    lines = read_gifts(spark, gifts_file(sf001))
    ordered = lines.orderBy("ENTERED_AT", "GIFT_ID").coalesce(1)
    halves = ordered.randomSplit([0.5, 0.5], seed=7)
    constituents = read_constituents(spark, f"{sf001}/constituents.parquet")
    jobs = [gift_stream.CurrentGiftStream, gift_stream.GiftSummaryStream, gift_stream.DailyTotalsStream,
            gift_stream.NewDonorStream, gift_stream.HourlyPostingCounts,
            lambda folder: gift_stream.GiftStreamValidation(folder, constituents)]
    for factory in jobs:
        folder = tempfile.mkdtemp(prefix="run-replay-", dir="/tmp")
        job = factory(folder)
        job.handle(halves[0], 0)
        job.handle(halves[1], 1)
        before = sorted(map(tuple, job.result(spark).collect()), key=repr)
        job.handle(halves[1], 1)
        assert sorted(map(tuple, job.result(spark).collect()), key=repr) == before, job.name
        # A batch that failed before committing: its folders lack the commit marker.
        for marker in Path(folder).glob("**/batch=1/_SUCCESS"):
            marker.unlink()
        factory(folder).handle(halves[1], 1)
        assert sorted(map(tuple, job.result(spark).collect()), key=repr) == before, job.name


def test_single_file_table_streams(spark, sf001):
    """A table stored as one Parquet file streams as that file alone."""
    got = catalog.new_donor_stream(spark, sf001)
    assert_same_rows(got.toPandas(), duckdb_result(sf001, sql("new_donor_stream")))


@pytest.mark.parametrize("job", [gift_stream.DailyTotalsStream, gift_stream.GiftSummaryStream, gift_stream.NewDonorStream,
                                 gift_stream.LargeGiftAlerts, gift_stream.HourlyPostingCounts,
                                 gift_stream.GiftStreamValidation])
def test_batches_are_not_cached(spark, sf001, tmp_path, monkeypatch, job):
    """A batch can hold most of the table, which then would not fit in memory."""
    cached = []
    monkeypatch.setattr(job, "process", lambda self, lines, batch_id: cached.append(lines.storageLevel.useMemory))
    more = [read_constituents(spark, f"{sf001}/constituents.parquet")] if job is gift_stream.GiftStreamValidation else []
    job(str(tmp_path), *more).handle(read_gifts(spark, gifts_file(sf001)), 0)
    assert cached == [False]


def test_a_batch_touches_old_and_new_owners(spark):
    gifts = "GIFT_ID long, CONSTITUENT_ID long, ENTERED_AT timestamp"
    day = pd.Timestamp("2024-01-01").to_pydatetime()
    later = pd.Timestamp("2024-01-02").to_pydatetime()
    previous = spark.createDataFrame([(1, 10, day), (2, 20, day), (3, None, day), (4, 40, day)], gifts)
    lines = spark.createDataFrame([(1, 11, later), (1, 11, later), (3, 30, later), (4, None, later), (5, 50, later)], gifts)
    found = gift_stream.upserted_gifts(previous, lines, "CONSTITUENT_ID")
    assert {(r.GIFT_ID, r.changed, r.before) for r in found.collect()} == {
        (1, True, 10), (2, False, 20), (3, True, None), (4, True, 40), (5, True, None)}
    touched = gift_stream.touched_values(found, "CONSTITUENT_ID")
    assert sorted(r[0] for r in touched.collect()) == [10, 11, 30, 40, 50]
