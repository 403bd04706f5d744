"""The cleaned constituent table that the scoring jobs start from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date_text, trimmed
from ..operators.current import current_gifts
from ..sources.tables import KEY

# Constituent types as the donor system spells them.
CONSTITUENT_TYPES = ["Individual", "Household", "Organization", "Foundation"]


def tidy(c: str) -> Column:
    """Text without outer white space and with single spaces inside; null if nothing is left."""
    text = F.trim(F.regexp_replace(c, r"\p{IsWhite_Space}+", " "))
    return F.when(text != "", text)


def date_and_time(c: str) -> Column:
    """Date text in one form, ``yyyy-MM-dd HH:mm:ss``; also reads ``MM/dd/yyyy``, null for all else."""
    iso = F.regexp_replace(trimmed(c), r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$1-$2")
    return parse_date_text(iso).cast("string")


def constituents_merge_clean(constituents: DataFrame, lines: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Constituents with tidy values and the last gift date of their current gift lines.

    Columns and rows stay as they are, so the scoring jobs can read the result
    instead of the export; cleaning it again changes nothing. Gift lines reduce
    to one date per constituent, map-side first, before they meet the table. A
    gift ``summary`` of these lines has the dates already; then they aren't read.
    """
    kind = tidy("CONSTITUENT_TYPE")
    for name in CONSTITUENT_TYPES:
        kind = F.when(F.lower(tidy("CONSTITUENT_TYPE")) == name.lower(), name).otherwise(kind)
    amount = F.col("TOTAL_GIFT_AMOUNT")
    cleaned = {"NAME": tidy("NAME"), "CONSTITUENT_TYPE": kind, "STATE": F.upper(tidy("STATE")),
               "TOTAL_GIFT_AMOUNT": F.when(~F.isnan(amount), amount),
               "FIRST_GIFT_DATE": date_and_time("FIRST_GIFT_DATE"), "LAST_GIFT_DATE": date_and_time("LAST_GIFT_DATE"),
               "LAST_GIFT_DATE_TRANS": F.col("_latest").cast("timestamp_ntz").cast("string")}
    if summary is None:
        latest = (current_gifts(lines, [KEY, "GIFT_DATE"]).where(F.col(KEY).isNotNull())
                  .groupBy(KEY).agg(F.max("GIFT_DATE").alias("_latest")))
    else:
        latest = summary.select(KEY, F.col("MOST_RECENT_GIFT").alias("_latest"))
    return constituents.join(latest, KEY, "left").select(
        *[cleaned.get(c, F.col(f"`{c}`")).alias(c) for c in constituents.columns])
