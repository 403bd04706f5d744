"""Current gift lines: one row per gift, later corrections replacing earlier lines.

A gift can arrive more than once: identical double imports share GIFT_ID and
ENTERED_AT, corrections carry a later ENTERED_AT. The current line of a gift is
its latest-entered one. This is a hash aggregate keyed by GIFT_ID with a
partial (map-side) step, so duplicates collapse before the shuffle and no
window sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GIFT_KEY = "GIFT_ID"
POSTED = "ENTERED_AT"


def current_gifts(lines: DataFrame, columns: list[str] | None = None,
                  with_line_count: bool = False) -> DataFrame:
    """The latest-entered line of every GIFT_ID.

    ``columns`` limits the kept columns (GIFT_ID and ENTERED_AT always stay),
    so the scan reads only what the caller uses. ``with_line_count`` adds
    ``n_lines``, the raw lines seen for the gift, copies included; lines that
    ``distinct_lines`` has collapsed count as often as their ``copies`` say.

    Each column is ``max_by(column, ENTERED_AT)``: lines tied on ENTERED_AT are
    identical copies, so the per-column picks always come from one line. With
    fixed-width columns (keys, dates, amounts) this is a hash aggregate whose
    partial step combines a gift's lines map-side (and which Spark skips by
    itself when most gifts have a single line).
    """
    keep = [c for c in (columns or lines.columns) if c not in (GIFT_KEY, POSTED)]
    counted = with_line_count and "copies" in keep
    if counted:
        keep.remove("copies")
    aggs = [F.max_by(F.col(c), F.col(POSTED)).alias(c) for c in keep]
    aggs.append(F.max(POSTED).alias(POSTED))
    if with_line_count:
        aggs.append((F.sum("copies") if counted else F.count(F.lit(1))).alias("n_lines"))
    grouped = lines.select(GIFT_KEY, POSTED, *keep, *(["copies"] if counted else [])).groupBy(GIFT_KEY).agg(*aggs)
    order = [c for c in lines.columns if c in keep or c in (GIFT_KEY, POSTED)]
    return grouped.select(*order, *(["n_lines"] if with_line_count else []))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line (GIFT_ID, ENTERED_AT) once, with ``copies``.

    Whole lines are grouped by sorting. They are dealt out first, so that a task sorts its share
    of the keys and not also all lines of the file part that it read.
    """
    others = [c for c in lines.columns if c not in (GIFT_KEY, POSTED)]
    grouped = lines.repartition(GIFT_KEY, POSTED).groupBy(GIFT_KEY, POSTED).agg(
        F.first(F.struct(*[F.col(c) for c in others])).alias("_line"),
        F.count(F.lit(1)).alias("copies"))
    return grouped.select(*[F.col(c) if c in (GIFT_KEY, POSTED) else F.col(f"_line.{c}").alias(c)
                            for c in lines.columns], "copies")
