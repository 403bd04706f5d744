"""Exact order statistics, global row numbers and current-gift de-duplication."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from donorscope.operators.current import current_gifts, distinct_lines
from donorscope.operators.order_stats import lexicographic_order_statistics, order_statistics
from donorscope.operators.ranking import global_row_number


@pytest.mark.parametrize("num_partitions", [1, 5, 60])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_order_statistics_equal_sorting(spark, seed, num_partitions):
    rng = random.Random(seed)
    groups = {g: [float(rng.choice([rng.randint(0, 5), rng.randint(0, 10**6)])) for _ in range(rng.randint(2, 400))]
              for g in range(3)}
    # a heavy tie: one value held by a third of group 0
    groups[0] += [3.0] * (len(groups[0]) // 2)
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    frame = spark.createDataFrame(rows, "g int, v double").repartition(5)
    positions = {g: sorted({0, len(vs) - 1, len(vs) // 2, rng.randrange(len(vs))}) for g, vs in groups.items()}
    hits = order_statistics(frame, positions, num_partitions=num_partitions)
    for g, vs in groups.items():
        ordered = sorted(vs)
        for p in positions[g]:
            hit = hits[g][p]
            assert hit.value == ordered[p]
            assert hit.below == sum(1 for v in vs if v < ordered[p])
            assert hit.count == vs.count(ordered[p])


def test_positions_can_depend_on_the_size_of_a_group(spark):
    frame = spark.createDataFrame([(g, float(v)) for g, n in ((0, 7), (1, 40)) for v in range(n)] + [(0, 6.0)], "g int, v double")
    sizes = []

    def last(n):
        sizes.append(n)
        return [n - 1] if n else []

    hits = order_statistics(frame, {0: last, 1: last, 2: last, 3: []})
    assert sizes == [8, 40, 0] and hits[2] == {}
    assert hits[0][7].below + hits[0][7].count == 8 and hits[1][39].value == 39.0


@pytest.mark.parametrize("num_partitions", [1, 25])
def test_lexicographic_order_statistics(spark, num_partitions):
    rng = random.Random(7)
    rows = [(rng.randint(1, 4), i) for i in rng.sample(range(10**6), 300)]
    df = spark.createDataFrame(rows, "c long, k long")
    ordered = sorted(rows)
    positions = [0, 17, 150, 299]
    got = lexicographic_order_statistics(df, ["c", "k"], positions, num_partitions=num_partitions)
    assert got == {p: ordered[p] for p in positions}


def test_global_row_number_is_a_total_order(spark):
    rng = random.Random(3)
    # a third of the rows share one count, as a hot key would
    rows = [(1 if i % 3 == 0 else rng.randint(1, 50), i) for i in rng.sample(range(10**7), 2000)]
    df = spark.createDataFrame(rows, "c long, k long").repartition(7)
    ranked = global_row_number(df, ["c", "k"], "rn", num_partitions=6).collect()
    got = {(r["c"], r["k"]): r["rn"] for r in ranked}
    assert got == {key: i + 1 for i, key in enumerate(sorted(rows))}


def test_current_gifts_latest_line_wins(spark):
    def t(h):
        return dt.datetime(2024, 1, 1, h)

    # made-up gift lines: a double import, a correction and a single line
    lines = [
        (1, 10, Decimal("5.00"), t(1)), (1, 10, Decimal("5.00"), t(1)),
        (2, 20, Decimal("50.00"), t(1)), (2, 20, Decimal("40.00"), t(3)), (2, 20, None, t(2)),
        (3, None, Decimal("-7.00"), t(5)),
    ]
    df = spark.createDataFrame(lines, "GIFT_ID long, CONSTITUENT_ID long, GIFT_AMOUNT decimal(18,2), ENTERED_AT timestamp")
    cur = {r["GIFT_ID"]: r for r in current_gifts(df, with_line_count=True).collect()}
    assert cur[1]["n_lines"] == 2 and cur[1]["GIFT_AMOUNT"] == Decimal("5.00")
    assert cur[2]["n_lines"] == 3 and cur[2]["GIFT_AMOUNT"] == Decimal("40.00")
    assert cur[3]["CONSTITUENT_ID"] is None and cur[3]["GIFT_AMOUNT"] == Decimal("-7.00")
    copies = {(r["GIFT_ID"], r["ENTERED_AT"]): r["copies"] for r in distinct_lines(df).collect()}
    assert copies[(1, t(1))] == 2 and len(copies) == 5


def test_current_gifts_keeps_null_of_latest_line(spark):
    lines = [(1, Decimal("9.00"), dt.datetime(2024, 1, 1)), (1, None, dt.datetime(2024, 2, 1))]
    df = spark.createDataFrame(lines, "GIFT_ID long, GIFT_AMOUNT decimal(18,2), ENTERED_AT timestamp")
    assert current_gifts(df).select(F.col("GIFT_AMOUNT")).first()[0] is None


def test_lines_are_dealt_out_before_they_are_sorted(spark):
    """A task then sorts its share of the keys, and not all lines of the file part that it reads."""
    at = dt.datetime(2024, 5, 1, 12)
    lines = spark.createDataFrame([(1, at, "Cash"), (1, at, "Cash"), (2, at, None)], "GIFT_ID bigint, ENTERED_AT timestamp, GIFT_TYPE string")
    found = distinct_lines(lines)
    assert sorted((r.GIFT_ID, r.GIFT_TYPE, r.copies) for r in found.collect()) == [(1, "Cash", 2), (2, None, 1)]
    plan = distinct_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("Exchange"):]
