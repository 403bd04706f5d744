"""Strict parsing of exported date text and whole-day recency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of date text once surrounding white space is removed.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"

MICROS_PER_DAY = 86_400_000_000

DEFAULT_AS_OF = "2026-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with leading and trailing white space (spaces, tabs, newlines) removed."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_date_text(c: Column | str) -> Column:
    """Date text to ``TIMESTAMP_NTZ``, or null.

    Text counts only if, trimmed, it reads ``yyyy-MM-dd`` or
    ``yyyy-MM-dd HH:mm:ss`` and names a real calendar date and time; anything
    else (``unknown``, ``TBD``, ``0000-00-00``, ``MM/dd/yyyy``, ``2023-02-30`` ...)
    becomes null instead of failing the job.
    """
    t = trimmed(c)
    return F.when(t.rlike(DATE_TEXT_PATTERN), t).try_cast("timestamp_ntz")


def date_text_is_bad(c: Column | str) -> Column:
    """True when the text is present but does not parse."""
    return _col(c).isNotNull() & parse_date_text(c).isNull()


def as_of_value(as_of: str | dt.datetime | dt.date | None) -> dt.datetime:
    """Resolve a snapshot time once on the driver, so all actions share it."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of).strip())


def as_of_literal(as_of: str | dt.datetime | dt.date | None) -> Column:
    value = as_of_value(as_of)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def recency_days(date: Column | str, as_of) -> Column:
    """Whole days from ``date`` to ``as_of``, floored; negative for future dates.

    Computed from the exact microsecond difference with decimal arithmetic, so
    it stays exact for any representable date (a double would round far dates).
    """
    micros = F.timestamp_diff("MICROSECOND", _col(date), as_of_literal(as_of))
    days = micros.cast("decimal(20,0)") / F.lit(MICROS_PER_DAY).cast("decimal(20,0)")
    return F.floor(days).cast("bigint")


def recency_above(date: Column | str, days: int, as_of) -> Column:
    """``recency_days(date, as_of) > days`` as one timestamp comparison.

    Floored whole days exceed ``days`` exactly when the gift is at least
    ``days + 1`` full days before ``as_of``, so the test needs no arithmetic on
    the row.
    """
    cutoff = as_of_value(as_of) - dt.timedelta(days=int(days) + 1)
    return _col(date) <= F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
