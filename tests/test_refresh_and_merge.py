"""The refresh of the whole donor file, merged constituents and fund suggestions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from donorscope import catalog
from donorscope.plans import refresh
from donorscope.plans.cleaning import constituents_merge_clean
from donorscope.plans.merging import merged_constituents, moved_gifts
from donorscope.plans.suggestions import fund_suggestions
from donorscope.sources.sinks import Version, latest_version, published
from donorscope.sources.tables import CONSTITUENTS_SCHEMA


def test_members_of_a_group_become_one(spark):
    rows = [(5, "Ann B", None, "NY", 2, 10.0, "2020-01-01 00:00:00", None, None),
            (3, None, None, "NY", None, None, "2019-01-01 00:00:00", "2021-01-01 00:00:00", None),
            (9, "Anne B", "Household", "NJ", 1, 5.5, None, "2022-01-01 00:00:00", None),
            (4, "Carl", "Individual", "TX", None, None, None, None, None)]
    merges = spark.createDataFrame([(5, 3), (3, 3), (9, 3)], "CONSTITUENT_ID long, group_id long")
    found = merged_constituents(spark.createDataFrame(rows, CONSTITUENTS_SCHEMA), merges)
    assert {tuple(r) for r in found.collect()} == {
        (3, "Ann B", "Household", "NY", 3, 15.5, "2019-01-01 00:00:00", "2022-01-01 00:00:00", None, 3),
        (4, "Carl", "Individual", "TX", None, None, None, None, None, 1)}
    lines = spark.createDataFrame([(1, 9), (2, 4), (3, None), (3, None)], "GIFT_ID long, CONSTITUENT_ID long")
    assert sorted(tuple(r) for r in moved_gifts(lines, merges).fillna(0).collect()) == [(1, 3), (2, 4), (3, 0), (3, 0)]


def test_merging_again_finds_nothing(spark, sf01, tmp_path):
    first = catalog.duplicate_constituents_merge(spark, sf01, output=str(tmp_path / "a"))
    total = catalog.constituents_table(spark, sf01).count()
    assert first.agg(F.sum("members")).first()[0] == total > first.count()
    tables = tmp_path / "tables"
    for name in ("constituents", "gifts"):
        published(spark, str(tmp_path / "a"), name).write.parquet(str(tables / f"{name}.parquet"))
    again = catalog.duplicate_constituents_merge(spark, str(tables), output=str(tmp_path / "b"))
    assert again.count() == first.count() and again.where("members > 1").isEmpty()
    assert published(spark, str(tmp_path / "a"), "gifts").count() == catalog.gifts_table(spark, sf01).count()


def test_refresh_publishes_all_or_nothing(spark, sf01, tmp_path, monkeypatch):
    output = str(tmp_path / "file")
    report = {(r.result, r.part): r.n_rows for r in catalog.donor_file_refresh(spark, sf01, output=output).collect()}
    lines = catalog.gifts_table(spark, sf01)
    parts = defaultdict(int)
    for (result, _), n in report.items():
        parts[result] += n
    assert parts["gifts"] == lines.select("GIFT_ID").distinct().count()
    assert parts["master"] == catalog.constituents_table(spark, sf01).count()
    bad = published(spark, output, "quarantine").toPandas()
    assert report["gifts", "bad"] == len(bad) == bad.GIFT_ID.nunique() > 0
    assert {p: n for (result, p), n in report.items() if result == "problems"} == Counter(
        p["problem"] for problems in bad.problems for p in problems)
    assert published(spark, output, "gifts").where("GIFT_AMOUNT = 0 or GIFT_DATE is null").isEmpty()
    sizes = {r.RFM_Segment: r["count"] for r in published(spark, output, "segment_size_report").collect()}
    assert sizes == {p: n for (result, p), n in report.items() if result == "master"}

    before = latest_version(spark, output)

    def failing(*_):
        raise RuntimeError("out of space")

    monkeypatch.setattr(refresh, "run_report", failing)  # the last step, when all other tables are written
    with pytest.raises(RuntimeError, match="out of space"):
        catalog.donor_file_refresh(spark, sf01, output=output)
    assert latest_version(spark, output) == before


def test_refresh_reads_the_good_gifts_once(spark, sf01, tmp_path, monkeypatch):
    """Dates and counts of the good gifts come from their summary, and give the same constituents."""
    inputs, write = {}, Version.write

    def recorded(version, name, df):
        inputs[name] = {file.split("/")[-2] for file in df.inputFiles()}
        return write(version, name, df)

    monkeypatch.setattr(Version, "write", recorded)
    output = str(tmp_path / "file")
    catalog.donor_file_refresh(spark, sf01, output=output)
    assert [name for name, tables in inputs.items() if "gifts" in tables] == ["gift_summary"]
    assert inputs["report"] == {"gift_summary", "quarantine", "segment_size_report"}
    from_lines = constituents_merge_clean(catalog.constituents_table(spark, sf01), published(spark, output, "gifts"))
    assert Counter(map(str, from_lines.collect())) == Counter(map(str, published(spark, output, "constituents").collect()))


def test_suggestions_follow_shared_donors(spark, sf01):
    """Made-up donors of whom those of fund A also support B, while C is the most popular fund."""
    day, rows = dt.date(2024, 5, 1), []
    for donor in range(900):
        funds = ["A", "B"] if donor < 300 else ["A"] if donor < 310 else ["C", "D"] if donor < 320 else ["C"]
        rows += [(donor, fund, day, 5) for fund in funds]
    rows += [(300, "B", dt.date(2025, 12, 31), 5), (301, "B", dt.date(2026, 1, 1), 5), (302, "E", dt.date(2025, 2, 1), 5),
             (950, None, day, 5), (951, "A", day, 0), (None, "A", day, 5)]
    lines = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                  "GIFT_ID long, CONSTITUENT_ID long, FUND_CODE string, GIFT_DATE date, amount int")
    lines = lines.select("*", F.col("amount").cast("decimal(18,2)").alias("GIFT_AMOUNT"),
                         F.timestamp_seconds(F.lit(1)).alias("ENTERED_AT"))
    found = defaultdict(dict)
    for r in fund_suggestions(lines).collect():
        found[r.CONSTITUENT_ID][r.suggestion_rank] = (r.FUND_CODE, r.taken)
    assert found[300] == {1: ("B", 1), 2: ("C", 0), 3: ("D", 0)} and found[301][1] == ("B", 0)
    assert found[0] == {1: ("C", 0), 2: ("D", 0)} and found[315] == {1: ("A", 0), 2: ("B", 0)}
    assert [found[950][i][0] for i in (1, 2, 3)] == ["C", "A", "B"] and set(found) == {*range(900), 950}


def test_suggestions_are_as_good_as_popular_funds(spark, sf01):
    found = catalog.fund_suggestions(spark, sf01).toPandas()
    gifts = catalog.gifts_table(spark, sf01).toPandas().sort_values("ENTERED_AT").drop_duplicates("GIFT_ID", keep="last")
    gifts = gifts[gifts.CONSTITUENT_ID.notna() & gifts.GIFT_DATE.notna() & (gifts.GIFT_AMOUNT > 0)]
    past = gifts[gifts.GIFT_DATE < dt.date(2025, 1, 1)]
    later = gifts[(gifts.GIFT_DATE >= dt.date(2025, 1, 1)) & (gifts.GIFT_DATE < dt.date(2026, 1, 1))]
    taken = set(zip(later.CONSTITUENT_ID, later.FUND_CODE))
    popular = past.drop_duplicates(["CONSTITUENT_ID", "FUND_CODE"]).FUND_CODE.value_counts().sort_index().sort_values(
        ascending=False, kind="stable").index
    expected = 0
    own = past.groupby("CONSTITUENT_ID").FUND_CODE.agg(set)
    for donor, funds in own.items():
        expected += sum((donor, fund) in taken for fund in [f for f in popular if f not in funds][:3])
    assert set(found.CONSTITUENT_ID) == {d for d, funds in own.items() if len(popular) > len(funds & set(popular))}
    assert all(f not in own[d] for d, f in zip(found.CONSTITUENT_ID, found.FUND_CODE))
    assert found.taken.sum() == sum(pair in taken for pair in zip(found.CONSTITUENT_ID, found.FUND_CODE))
    assert found.taken.sum() >= 0.9 * expected > 0
