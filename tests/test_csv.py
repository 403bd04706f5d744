"""CSV files keep every value on the way out and back."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from donorscope import catalog
from donorscope.sources.csv import read_csv_export, read_csv_typed, write_csv
from donorscope.sources.tables import CONSTITUENTS_SCHEMA


def test_export_reads_back_unchanged(spark, tmp_path):
    # Made-up rows with everything that CSV has to quote.
    rows = [(1, 'a "quoted", word'), (2, ""), (3, None), (4, "two\nlines"), (None, "  spaces  "), (1, 'a "quoted", word')]
    table = spark.createDataFrame(rows, "id bigint, name string")
    write_csv(table, str(tmp_path / "out"))
    write_csv(table, str(tmp_path / "out"))
    back = read_csv_export(spark, str(tmp_path / "out"), table.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))


def test_no_file_grows_with_the_table(spark, tmp_path):
    table = spark.range(25).coalesce(1)
    write_csv(table, str(tmp_path / "out"), rows_per_file=10)
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3
    assert sorted(r.id for r in read_csv_export(spark, str(tmp_path / "out"), table.schema).collect()) == list(range(25))


def test_missing_marks_become_null(spark, tmp_path):
    (tmp_path / "in.csv").write_text('id,name\n7,N/A\nNULL,"Na, Ann"\n,\n')
    schema = spark.createDataFrame([], "id bigint, name string").schema
    found = read_csv_typed(spark, str(tmp_path / "in.csv"), schema).collect()
    assert [tuple(r) for r in found] == [(7, None), (None, "Na, Ann"), (None, None)]


def test_a_missing_path_fails(spark, tmp_path):
    schema = spark.createDataFrame([], "id bigint").schema
    with pytest.raises(AnalysisException):
        read_csv_typed(spark, str(tmp_path / "none.csv"), schema)


def test_columns_are_found_by_name_in_every_file(spark, tmp_path):
    folder = tmp_path / "in 50%"
    folder.mkdir()
    (folder / "a b.csv").write_text('name,id,note\n"Ann, A",1,NA\n"two\nlines",2,x\n')
    (folder / "b.csv").write_text('﻿"id",other,name\n3,5,Bo\n')
    (folder / "empty.csv").write_text("")
    schema = spark.createDataFrame([], "id bigint, name string").schema
    found = read_csv_typed(spark, str(folder), schema, keep_unknown=True)
    rows = {r.id: (r.name, r.note, r.other) for r in found.collect()}
    assert rows == {1: ("Ann, A", None, None), 2: ("two\nlines", "x", None), 3: ("Bo", None, "5")}
    assert read_csv_typed(spark, str(folder), schema).columns == ["id", "name"]


def test_a_missing_column_fails(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id\n1\n")
    with pytest.raises(ValueError, match="lacks the columns name"):
        read_csv_typed(spark, str(tmp_path / "in.csv"), spark.createDataFrame([], "id bigint, name string").schema)


def test_master_from_exports_in_any_order(spark, sf001, tmp_path):
    """Exports in several files with other column orders, and columns that the job doesn't know."""
    constituents = catalog.constituents_table(spark, sf001).withColumn("MAIL_NAME", F.col("NAME"))
    summary = catalog.gift_summary_table(spark, sf001).withColumns({"MAIL_NAME": F.lit("of the summary"), "SOURCE": F.col("TOTAL_GIFTS")})
    for part, columns in enumerate((constituents.columns, constituents.columns[::-1])):
        write_csv(constituents.where(F.col("CONSTITUENT_ID") % 2 == part).select(columns), str(tmp_path / f"c/part={part}"))
    write_csv(summary.select(summary.columns[::-1]), str(tmp_path / "s"))
    for _ in range(2):
        master = catalog.rfm_master_from_csv(spark, str(tmp_path / "c/*"), str(tmp_path / "s"), str(tmp_path / "out"))
    plain = catalog.rfm_master(spark, sf001)
    keys = ["CONSTITUENT_ID", "TOTAL_GIFTS", "LAST_GIFT_DATE", "R_Score", "F_Score", "M_Score", "RFM_Segment"]
    assert master.count() == plain.count() and master.select(keys).exceptAll(plain.select(keys)).isEmpty()
    assert master.columns[9:12] == ["MAIL_NAME", "SOURCE", "MAIL_NAME_y"]
    assert read_csv_export(spark, str(tmp_path / "out"), master.schema).exceptAll(master).isEmpty()


def test_a_missing_export_fails_at_once(spark, tmp_path):
    (tmp_path / "in.csv").write_text(",".join(CONSTITUENTS_SCHEMA.names) + "\n")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        catalog.rfm_master_from_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "none"), str(tmp_path / "out"))
