"""Year-to-year gift size band moves: hand-built lines and the reference SQL on
the table with nulls and repeated rows."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

from donorscope.plans import models
from donorscope.sources.tables import GIFTS_SCHEMA, read_gifts

from .compare import assert_same_rows, duckdb_result

SQL = (Path(models.__file__).parent / "donor_band_migration.sql").read_text()


def _line(gift, cid, day, amount, entered):
    return (gift, cid, day, None if amount is None else Decimal(amount), "Cash", "F1", None, None,
            dt.datetime(2024, 1, 1) + dt.timedelta(days=entered))


def test_moves_between_years(spark):
    y = dt.date
    rows = [
        _line(1, 10, y(2022, 3, 1), "20.00", 0),      # donor 10: band 1 in 2022
        _line(2, 10, y(2023, 3, 1), "150.00", 1),     # ... band 3 in 2023: up
        _line(2, 10, y(2023, 3, 1), "150.00", 1),     # copy of the same line
        _line(3, 11, y(2022, 5, 1), "500.00", 0),     # donor 11: band 3, then lapsed
        _line(4, 12, y(2023, 6, 1), "30.00", 0),      # donor 12: new in 2023, band 2
        _line(5, 13, y(2022, 1, 1), "2000.00", 0),    # donor 13: band 4 ...
        _line(6, 13, y(2023, 1, 1), "40.00", 0),      # ... then band 2: down
        _line(7, 13, y(2023, 2, 1), "-40.00", 0),     # reversals set no band
        _line(8, 14, y(2023, 2, 1), "99.00", 0),      # corrected below: 99 -> 10
        _line(8, 14, y(2023, 2, 1), "10.00", 5),
        _line(9, None, y(2022, 2, 1), "90.00", 0),    # no giver
        _line(10, 15, None, "90.00", 0),              # no date
    ]
    got = models.donor_band_migration(spark.createDataFrame(rows, GIFTS_SCHEMA)).toPandas()
    moves = {(r.year, r.from_band, r.to_band): (r.movement, r.donors) for r in got.itertuples()}
    assert moves == {
        (2022, 1, 3): ("up", 1),
        (2022, 3, 0): ("lapsed", 1),
        (2022, 0, 2): ("new", 1),
        (2022, 4, 2): ("down", 1),
        (2022, 0, 1): ("new", 1),
    }
    up = got[(got.from_band == 1) & (got.to_band == 3)].iloc[0]
    assert (up.amount_from, up.amount_to) == (20.0, 150.0)


def test_odd_table_matches_reference_sql(spark, data_root):
    odd = f"{data_root}/odd"
    got = models.donor_band_migration(read_gifts(spark, f"{odd}/gifts.parquet")).toPandas()
    assert_same_rows(got, duckdb_result(odd, SQL))
