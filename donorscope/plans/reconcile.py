"""Correct constituent gift counts and dates from the trusted gift summary."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_date_text
from ..sources.tables import KEY

# Summary columns renamed while joined, so they cannot clash with profile columns.
RELIABLE_COUNT = "RELIABLE_TOTAL_GIFTS"
RELIABLE_LAST = "RELIABLE_LAST_GIFT_DATE"
RELIABLE_FIRST = "RELIABLE_FIRST_GIFT_DATE"


def as_timestamp(df: DataFrame, name: str) -> Column:
    """A date column as ``TIMESTAMP_NTZ``: text is parsed strictly, dates read as midnight."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return parse_date_text(F.col(name))
    return F.col(name).cast("timestamp_ntz")


def reliable_summary(summary: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Key plus the summary's count and parsed dates under their reliable names,
    and the columns that ``extra`` maps to their new names."""
    return summary.select(
        F.col(KEY),
        F.col("TOTAL_GIFTS").alias(RELIABLE_COUNT),
        as_timestamp(summary, "MOST_RECENT_GIFT").alias(RELIABLE_LAST),
        as_timestamp(summary, "FIRST_GIFT").alias(RELIABLE_FIRST),
        *[F.col(f"`{old}`").alias(new) for old, new in (extra or {}).items()],
    )


def reconcile_constituents(constituents: DataFrame, summary: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """One row per constituent, original column order, corrected from the summary.

    * ``TOTAL_GIFTS``: the summary count whenever it is not null (even 0).
    * ``LAST_GIFT_DATE`` / ``FIRST_GIFT_DATE``: the parsed summary date when it
      parses, else the parsed profile date; the summary wins even when older.
    * Everything else, the amount included, is unchanged. Summary keys with no
      constituent vanish (left join from the constituents).
    * The summary's columns named in ``extra`` follow at the end; one that the
      constituents have too gets ``_y`` added to its name.

    Keys are unique on both sides, so the join cannot multiply rows or skew.
    """
    # Dates are parsed on each side below the join: the join keeps the parsing
    # in one place even when later filters are pushed through the projections.
    parsed = constituents.withColumns({
        "LAST_GIFT_DATE": as_timestamp(constituents, "LAST_GIFT_DATE"),
        "FIRST_GIFT_DATE": as_timestamp(constituents, "FIRST_GIFT_DATE"),
    })
    renamed = {c: f"{c}_y" if c in constituents.columns else c for c in extra}
    joined = parsed.join(reliable_summary(summary, renamed), KEY, "left")
    replaced = {
        "TOTAL_GIFTS": F.coalesce(F.col(RELIABLE_COUNT), F.col("TOTAL_GIFTS")),
        "LAST_GIFT_DATE": F.coalesce(F.col(RELIABLE_LAST), F.col("LAST_GIFT_DATE")),
        "FIRST_GIFT_DATE": F.coalesce(F.col(RELIABLE_FIRST), F.col("FIRST_GIFT_DATE")),
    }
    return joined.select(*[
        replaced[c].alias(c) if c in replaced else F.col(f"`{c}`")
        for c in [*constituents.columns, *renamed.values()]])


def orphan_summary_keys(constituents: DataFrame, summary: DataFrame) -> DataFrame:
    """Summary rows whose key has no constituent: what the master job drops."""
    return summary.join(constituents.select(KEY), KEY, "left_anti")
