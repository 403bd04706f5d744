"""Data-quality audits around reconciliation and scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date_text
from ..sources.tables import KEY
from .reconcile import RELIABLE_COUNT, reliable_summary


def _with_summary(constituents: DataFrame, summary: DataFrame) -> DataFrame:
    """Constituents joined to the parsed summary, original columns untouched."""
    return constituents.join(reliable_summary(summary), KEY, "left")


def _undated(constituents: DataFrame, summary: DataFrame) -> DataFrame:
    """Each constituent with the (job, count) pairs under which it is undated.

    Both jobs are judged on one joined row and the hits are exploded, so the
    audit is a single pass.
    """
    profile_count = F.col("TOTAL_GIFTS")
    master_count = F.coalesce(F.col(RELIABLE_COUNT), F.col("TOTAL_GIFTS"))
    profile_date = F.coalesce(parse_date_text("LAST_GIFT_DATE_TRANS"), parse_date_text("LAST_GIFT_DATE"))
    master_date = F.coalesce(F.col("RELIABLE_LAST_GIFT_DATE"), parse_date_text("LAST_GIFT_DATE"))

    def hit(job: str, count: Column, date: Column) -> Column:
        return F.when((count > 0) & date.isNull(),
                      F.struct(F.lit(job).alias("job"), count.alias("count")))

    return _with_summary(constituents, summary).select(
        KEY, "LAST_GIFT_DATE", "LAST_GIFT_DATE_TRANS",
        F.filter(F.array(hit("profile", profile_count, profile_date),
                         hit("master", master_count, master_date)),
                 lambda x: x.isNotNull()).alias("hits"))


def undated_donors(constituents: DataFrame, summary: DataFrame) -> DataFrame:
    """Donors (count > 0) with no usable last gift date, per job that drops them."""
    return (_undated(constituents, summary)
            .select(KEY, F.explode("hits").alias("h"), "LAST_GIFT_DATE", "LAST_GIFT_DATE_TRANS")
            .select(KEY, F.col("h.job").alias("job"), F.col("h.count").alias("TOTAL_GIFTS"),
                    "LAST_GIFT_DATE", "LAST_GIFT_DATE_TRANS"))


def undated_donor_count(constituents: DataFrame, summary: DataFrame) -> DataFrame:
    """Exactly one row: undated donors under the profile and the master rules."""
    hits = _undated(constituents, summary)

    def count_job(job: str) -> Column:
        matching = F.size(F.filter("hits", lambda x: x["job"] == job))
        return F.coalesce(F.sum(matching), F.lit(0)).cast("bigint")

    return hits.agg(count_job("profile").alias("profile_undated"),
                    count_job("master").alias("master_undated"))


def profile_undated_count(constituents: DataFrame) -> int:
    """Donors whose own profile has no usable last gift date."""
    dated = F.coalesce(parse_date_text("LAST_GIFT_DATE_TRANS"), parse_date_text("LAST_GIFT_DATE"))
    return constituents.filter((F.col("TOTAL_GIFTS") > 0) & dated.isNull()).count()


def _text(c: Column, kind: str) -> Column:
    if kind == "count":
        return c.cast("string")
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def reconciliation_changes(constituents: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per constituent and field whose value the summary replaced.

    Values are compared as text (counts in plain decimal, dates as
    ``yyyy-MM-dd HH:mm:ss``); unparseable profile dates count as null.
    """
    joined = _with_summary(constituents, summary)
    fields = [
        ("TOTAL_GIFTS", F.col("TOTAL_GIFTS"), F.coalesce(F.col(RELIABLE_COUNT), F.col("TOTAL_GIFTS")), "count"),
        ("LAST_GIFT_DATE", parse_date_text("LAST_GIFT_DATE"),
         F.coalesce(F.col("RELIABLE_LAST_GIFT_DATE"), parse_date_text("LAST_GIFT_DATE")), "date"),
        ("FIRST_GIFT_DATE", parse_date_text("FIRST_GIFT_DATE"),
         F.coalesce(F.col("RELIABLE_FIRST_GIFT_DATE"), parse_date_text("FIRST_GIFT_DATE")), "date"),
    ]
    changes = F.array(*[
        F.struct(F.lit(name).alias("field"), _text(old, kind).alias("old_value"),
                 _text(new, kind).alias("new_value"))
        for name, old, new, kind in fields])
    return (joined.select(KEY, F.explode(changes).alias("c"))
            .filter(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
            .select(KEY, "c.field", "c.old_value", "c.new_value"))
