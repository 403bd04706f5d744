"""Column helpers for gift lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import trimmed

# Gift types as the gift system spells them.
GIFT_TYPES = ["Cash", "Recurring", "Pledge Payment", "Pledge", "Matching Gift",
              "In Kind", "Stock", "Soft Credit"]


def gift_type(c: Column | str = "GIFT_TYPE") -> Column:
    """GIFT_TYPE trimmed and matched without case to its canonical spelling;
    null for null or unknown text."""
    key = F.lower(trimmed(c))
    out = F.lit(None).cast("string")
    for name in reversed(GIFT_TYPES):
        out = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def month_text(c: Column | str = "GIFT_DATE") -> Column:
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def is_counted(amount: str = "GIFT_AMOUNT") -> Column:
    """A positive gift with a giver and a date."""
    return F.col("CONSTITUENT_ID").isNotNull() & F.col("GIFT_DATE").isNotNull() & (F.col(amount) > 0)


def lag_days() -> Column:
    """Whole days from GIFT_DATE to the UTC date of ENTERED_AT, whatever the session's time zone."""
    posted_day = F.floor(F.unix_seconds("ENTERED_AT") / 86_400)
    return (posted_day - F.unix_date("GIFT_DATE")).cast("int")
