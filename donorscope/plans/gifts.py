"""Gift-line analytics over the current gift table.

Every report starts from :func:`operators.current.current_gifts`. Per-donor
work first reduces lines to one row per donor and day, month or year - the
calendar bounds how many such rows a donor can have, so even a giving pool
with a tenth of all lines yields a small, bounded group before any window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_of_value
from ..functions.gifts import gift_type, is_counted, lag_days, month_text
from ..operators.current import current_gifts, distinct_lines
from ..operators.order_stats import order_statistics
from ..session import ensure_checkpoint_dir

CID = "CONSTITUENT_ID"
AMOUNT = "GIFT_AMOUNT"
DATE = "GIFT_DATE"


def gift_intake_current(lines: DataFrame) -> DataFrame:
    """One row per GIFT_ID: its latest-entered line and the raw line count."""
    return current_gifts(lines, with_line_count=True)


def merge_intake(lines: DataFrame, current: DataFrame | None,
                 posted: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Merge gift lines into the current gifts and into ``posted``, the copies seen of each line.

    The line posted last wins. A line merged again counts its copies once, so a
    repeated run changes nothing. Either table may be None before the first run.
    """
    latest = current_gifts(lines)
    copies = lines.groupBy("GIFT_ID", "ENTERED_AT").agg(F.count(F.lit(1)).alias("copies"))
    if current is not None:
        latest = current_gifts(current.drop("n_lines").unionByName(latest))
        copies = copies.unionByName(posted).groupBy("GIFT_ID", "ENTERED_AT").agg(F.max("copies").alias("copies"))
    return latest, copies


def with_line_counts(current: DataFrame, posted: DataFrame) -> DataFrame:
    """Current gifts with ``n_lines``, the raw lines of each, copies included."""
    return current.join(posted.groupBy("GIFT_ID").agg(F.sum("copies").alias("n_lines")), "GIFT_ID")


def gift_summary_from_gifts(lines: DataFrame) -> DataFrame:
    """Per constituent: current gift count, last and first gift date, net amount.

    The aggregate combines map-side, so a donor with a tenth of all lines
    costs one partial row per partition.
    """
    return summarize_current(current_gifts(lines, [CID, DATE, AMOUNT]))


def summarize_current(current: DataFrame) -> DataFrame:
    """The per-constituent summary of already current gift rows."""
    cur = current.filter(F.col(CID).isNotNull())
    return cur.groupBy(CID).agg(
        F.count(F.lit(1)).alias("TOTAL_GIFTS"),
        F.max(DATE).alias("MOST_RECENT_GIFT"),
        F.min(DATE).alias("FIRST_GIFT"),
        F.sum(AMOUNT).alias("TOTAL_GIFT_AMOUNT"))


def duplicate_gift_lines(lines: DataFrame) -> DataFrame:
    """Gifts with more than one raw line: double imports versus corrections."""
    per_gift = lines.groupBy("GIFT_ID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("ENTERED_AT").alias("versions"),
        F.min("ENTERED_AT").alias("first_entered"),
        F.max("ENTERED_AT").alias("last_entered"),
        F.count(AMOUNT).alias("_with_amount"),
        F.min(AMOUNT).alias("_lo"), F.max(AMOUNT).alias("_hi"))
    changed = (F.col("_lo") != F.col("_hi")) | (
        (F.col("_with_amount") > 0) & (F.col("_with_amount") < F.col("lines")))
    return (per_gift.filter(F.col("lines") > 1)
            .select("GIFT_ID", "lines", "versions", "first_entered", "last_entered",
                    F.coalesce(changed, F.lit(False)).alias("amount_changed")))


def fund_totals(lines: DataFrame) -> DataFrame:
    """Per fund: gifts, distinct donors, net and reversed amounts, date span."""
    cur = current_gifts(lines, ["FUND_CODE", CID, DATE, AMOUNT])
    return cur.groupBy("FUND_CODE").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.count_distinct(CID).alias("donors"),
        F.sum(AMOUNT).alias("net_amount"),
        F.coalesce(F.sum(F.when(F.col(AMOUNT) < 0, F.col(AMOUNT))),
                   F.lit(0).cast("decimal(28,2)")).alias("reversed_amount"),
        F.min(DATE).alias("first_gift"),
        F.max(DATE).alias("last_gift"))


def size_band(amount: str = AMOUNT):
    a = F.col(amount)
    return (F.when(a.isNull(), "unknown").when(a < 0, "reversal").when(a == 0, "zero")
            .when(a < 25, "under_25").when(a < 100, "25_to_99").when(a < 1000, "100_to_999")
            .when(a < 10000, "1000_to_9999").otherwise("10000_plus"))


def gift_size_bands(lines: DataFrame) -> DataFrame:
    """Current gifts, donors and amount per gift size band."""
    cur = current_gifts(lines, [CID, AMOUNT]).withColumn("band", size_band())
    return cur.groupBy("band").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.count_distinct(CID).alias("donors"),
        F.sum(AMOUNT).alias("amount"))


def monthly_giving_by_type(lines: DataFrame) -> DataFrame:
    """Current gifts, donors and amount per calendar month and normalized type."""
    cur = (current_gifts(lines, [CID, DATE, AMOUNT, "GIFT_TYPE"]).filter(F.col(DATE).isNotNull())
           .select(month_text().alias("month"), gift_type().alias("gift_type"), CID, AMOUNT))
    return cur.groupBy("month", "gift_type").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.count_distinct(CID).alias("donors"),
        F.sum(AMOUNT).alias("amount"))


def campaign_performance(lines: DataFrame) -> DataFrame:
    """Per campaign: gifts, donors, net, average positive gift, first-time donors.

    A first-time donor's earliest gift day carries a gift of the campaign. The
    earliest day comes from a per-donor reduction to distinct (day, campaign)
    pairs, which the calendar bounds, so no donor's lines meet in one window.
    """
    cur = current_gifts(lines, [CID, DATE, AMOUNT, "CAMPAIGN_CODE"])
    stats = cur.filter(F.col("CAMPAIGN_CODE").isNotNull()).groupBy("CAMPAIGN_CODE").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.count_distinct(CID).alias("donors"),
        F.sum(AMOUNT).alias("net_amount"),
        F.avg(F.when(F.col(AMOUNT) > 0, F.col(AMOUNT).cast("double"))).alias("avg_gift"))
    days = (cur.filter(F.col(CID).isNotNull() & F.col(DATE).isNotNull())
            .groupBy(CID, DATE, "CAMPAIGN_CODE").agg(F.lit(1).alias("_one")))
    first_day = F.min(DATE).over(Window.partitionBy(CID))
    firsts = (days.withColumn("_first", first_day)
              .filter((F.col(DATE) == F.col("_first")) & F.col("CAMPAIGN_CODE").isNotNull())
              .groupBy("CAMPAIGN_CODE").agg(F.count_distinct(CID).alias("new_donors")))
    return (stats.join(firsts, "CAMPAIGN_CODE", "left")
            .select("CAMPAIGN_CODE", "gifts", "donors", "net_amount", "avg_gift",
                    F.coalesce("new_donors", F.lit(0)).cast("bigint").alias("new_donors")))


def donor_lifetime_value(lines: DataFrame) -> DataFrame:
    """Per constituent: gifts, net amount, first/last gift, active years, amount per year."""
    cur = current_gifts(lines, [CID, DATE, AMOUNT]).filter(F.col(CID).isNotNull())
    per = cur.groupBy(CID).agg(
        F.count(F.lit(1)).alias("gifts"),
        F.sum(AMOUNT).alias("net_amount"),
        F.min(DATE).alias("first_gift"),
        F.max(DATE).alias("last_gift"),
        F.count_distinct(F.when(F.col(AMOUNT) > 0, F.year(DATE))).cast("int").alias("active_years"))
    per_year = F.when(F.col("active_years") > 0,
                      F.col("net_amount").cast("double") / F.col("active_years"))
    return per.withColumn("per_active_year", per_year)


def _donor_years(lines: DataFrame) -> DataFrame:
    """Distinct (donor, year) with a counted gift, and the year's counted amount."""
    cur = current_gifts(lines, [CID, DATE, AMOUNT]).filter(is_counted())
    return cur.groupBy(CID, F.year(DATE).alias("year")).agg(F.sum(AMOUNT).alias("amount"))


def donor_retention_by_year(lines: DataFrame) -> DataFrame:
    """Donors per year, retained from the year before, first-time donors, retention rate."""
    years = _donor_years(lines)
    by_donor = Window.partitionBy(CID).orderBy("year")
    flagged = years.select(
        "year",
        (F.lag("year").over(by_donor) == F.col("year") - 1).alias("_retained"),
        F.lag("year").over(by_donor).isNull().alias("_new"))
    per_year = flagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("donors"),
        F.count_if(F.col("_retained")).alias("retained"),
        F.count_if(F.col("_new")).alias("new_donors"))
    prev = per_year.select((F.col("year") + 1).alias("year"), F.col("donors").alias("_prev"))
    return (per_year.join(prev, "year", "left")
            .select(F.col("year").cast("int"), "donors", "retained", "new_donors",
                    (F.col("retained") / F.col("_prev")).alias("retention_rate")))


def fund_retention_by_year(lines: DataFrame) -> DataFrame:
    """Per fund and year: donors with a positive gift to the fund, those who
    also gave to it the year before, donors new to the fund, retention rate.

    Lines reduce to distinct (fund, donor, year) first; the window per
    (fund, donor) then holds at most one row per calendar year.
    """
    cur = current_gifts(lines, ["FUND_CODE", CID, DATE, AMOUNT]).filter(is_counted())
    years = cur.groupBy("FUND_CODE", CID, F.year(DATE).alias("year")).agg(F.lit(1).alias("_one"))
    prior = F.lag("year").over(Window.partitionBy("FUND_CODE", CID).orderBy("year"))
    flagged = years.select("FUND_CODE", "year", (prior == F.col("year") - 1).alias("_retained"),
                           prior.isNull().alias("_new"))
    per_year = flagged.groupBy("FUND_CODE", "year").agg(
        F.count(F.lit(1)).alias("donors"),
        F.count_if(F.col("_retained")).alias("retained"),
        F.count_if(F.col("_new")).alias("new_to_fund"))
    prev = per_year.select("FUND_CODE", (F.col("year") + 1).alias("year"), F.col("donors").alias("_prev"))
    return (per_year.join(prev, ["FUND_CODE", "year"], "left")
            .select("FUND_CODE", F.col("year").cast("int"), "donors", "retained", "new_to_fund",
                    (F.col("retained") / F.col("_prev")).alias("retention_rate")))


def fund_switching(lines: DataFrame) -> DataFrame:
    """Donors whose largest fund differs from the year before, per pair of funds.

    Lines reduce to one sum per donor, year and fund, then to one fund per donor
    and year (of equal sums the first by name), so a window holds one row a year.
    """
    cur = current_gifts(lines, ["FUND_CODE", CID, DATE, AMOUNT]).filter(is_counted())
    sums = cur.groupBy(CID, F.year(DATE).alias("year"), "FUND_CODE").agg(F.sum(AMOUNT).alias("amount"))
    largest = sums.groupBy(CID, "year").agg(
        F.min(F.struct((-F.col("amount")).alias("rank"), "FUND_CODE"))["FUND_CODE"].alias("to_fund"))
    by_donor = Window.partitionBy(CID).orderBy("year")
    moves = (largest.withColumns({"from_fund": F.lag("to_fund").over(by_donor), "before": F.lag("year").over(by_donor)})
             .filter((F.col("before") == F.col("year") - 1) & (F.col("from_fund") != F.col("to_fund"))))
    return (moves.groupBy("from_fund", "to_fund", CID).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("from_fund", "to_fund").agg(F.count(F.lit(1)).alias("donors"), F.sum("n").alias("switches")))


def first_gift_cohorts(lines: DataFrame) -> DataFrame:
    """Donors and amount per (first-gift year cohort, gift year)."""
    years = _donor_years(lines)
    cohort = F.min("year").over(Window.partitionBy(CID))
    return (years.withColumn("cohort_year", cohort)
            .groupBy("cohort_year", "year")
            .agg(F.count(F.lit(1)).alias("donors"), F.sum("amount").alias("amount"))
            .select(F.col("cohort_year").cast("int"), F.col("year").cast("int"), "donors",
                    F.col("amount").cast("decimal(28,2)")))


def giving_streaks(lines: DataFrame, year: int = 2025) -> DataFrame:
    """Longest and current run of consecutive giving years per donor."""
    years = _donor_years(lines).select(CID, "year")
    island = F.col("year") - F.row_number().over(Window.partitionBy(CID).orderBy("year"))
    runs = (years.withColumn("_island", island).groupBy(CID, "_island")
            .agg(F.count(F.lit(1)).alias("_len"), F.min("year").alias("_start"),
                 F.max("year").alias("_end")))
    # The current run is the part up to ``year`` of the run that contains it.
    holds_year = (F.col("_start") <= year) & (F.col("_end") >= year)
    return runs.groupBy(CID).agg(
        F.max("_len").cast("int").alias("longest_streak"),
        F.coalesce(F.max(F.when(holds_year, F.lit(year) - F.col("_start") + 1)), F.lit(0))
        .cast("int").alias("current_streak"),
        F.sum("_len").cast("int").alias("giving_years"))


def lapsed_reactivations(lines: DataFrame) -> DataFrame:
    """Donors giving again after two or more full calendar years without a gift."""
    years = _donor_years(lines)
    prior = F.lag("year").over(Window.partitionBy(CID).orderBy("year"))
    return (years.withColumn("prior_year", prior)
            .filter(F.col("year") - F.col("prior_year") >= 3)
            .select(CID, F.col("year").cast("int"), F.col("prior_year").cast("int"),
                    (F.col("year") - F.col("prior_year") - 1).cast("int").alias("gap_years"),
                    "amount"))


def pledge_balances(lines: DataFrame) -> DataFrame:
    """Pledged, paid and outstanding pledge amounts per constituent."""
    cur = (current_gifts(lines, [CID, AMOUNT, "GIFT_TYPE"]).filter(F.col(CID).isNotNull())
           .withColumn("_type", gift_type()))
    pledge = cur.filter(F.col("_type").isin("Pledge", "Pledge Payment"))
    zero = F.lit(0).cast("decimal(28,2)")
    per = pledge.groupBy(CID).agg(
        F.coalesce(F.sum(F.when(F.col("_type") == "Pledge", F.col(AMOUNT))), zero).alias("pledged"),
        F.coalesce(F.sum(F.when(F.col("_type") == "Pledge Payment", F.col(AMOUNT))), zero).alias("paid"))
    return per.withColumn("outstanding", F.col("pledged") - F.col("paid"))


def recurring_donor_status(lines: DataFrame, as_of=None, active_days: int = 45) -> DataFrame:
    """Recurring givers: first and latest recurring gift, months given, status at ``as_of``."""
    as_of_date = as_of_value(as_of or "2026-01-01").date()
    cur = current_gifts(lines, [CID, DATE, AMOUNT, "GIFT_TYPE"]).filter(
        (gift_type() == "Recurring") & F.col(CID).isNotNull() & (F.col(AMOUNT) > 0)
        & (F.col(DATE) <= F.lit(as_of_date)))
    per = cur.groupBy(CID).agg(
        F.min(DATE).alias("first_recurring"),
        F.max(DATE).alias("last_recurring"),
        F.count_distinct(month_text()).cast("int").alias("months_given"))
    active = F.datediff(F.lit(as_of_date), F.col("last_recurring")) <= active_days
    return per.withColumn("status", F.when(active, "active").otherwise("lapsed"))


def _month_index(c):
    return F.year(c) * 12 + F.month(c) - 1


def rolling_12m_donors(lines: DataFrame) -> DataFrame:
    """Active donors and amount per month over a trailing twelve-month window.

    A gift keeps its donor active for twelve months, or until the month of the
    donor's next gift, which starts a new spell. So spells of a donor never
    overlap, and their number per start month and length is a small table, from
    which all months are counted.
    """
    cur = current_gifts(lines, [CID, DATE, AMOUNT]).filter(is_counted())
    donor_months = cur.groupBy(CID, _month_index(F.col(DATE)).alias("start")).agg(
        F.sum(AMOUNT).alias("amount"))
    following = F.lead("start").over(Window.partitionBy(CID).orderBy("start"))
    spells = (donor_months.select("start", "amount", F.least(F.lit(12), following - F.col("start")).alias("length"))
              .groupBy("start", "length").agg(F.count(F.lit(1)).alias("donors"), F.sum("amount").alias("amount")))
    starting = F.col("m") == F.col("start")
    months = (spells.withColumn("m", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)))
              .groupBy("m").agg(F.sum(F.when(starting, F.col("donors"))).alias("donors_in_month"),
                                F.sum("donors").alias("active_12m"),
                                F.sum(F.when(starting, F.col("amount"))).alias("_amount"))
              .filter(F.col("donors_in_month").isNotNull()))
    trailing = Window.orderBy("m").rangeBetween(-11, 0)
    return (months.withColumn("amount_12m", F.sum("_amount").over(trailing))
            .select(F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"),
                                    F.pmod(F.col("m"), F.lit(12)) + 1).alias("month"),
                    "donors_in_month", "active_12m", F.col("amount_12m").cast("decimal(28,2)")))


def _donor_net(lines: DataFrame) -> DataFrame:
    cur = current_gifts(lines, [CID, AMOUNT]).filter(F.col(CID).isNotNull())
    return cur.groupBy(CID).agg(F.sum(AMOUNT).alias("net_amount"),
                                F.count(F.lit(1)).alias("gifts"))


def top_donors(lines: DataFrame, constituents: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` constituents by net giving, with names and gift counts.

    ``orderBy().limit()`` plans a per-partition top-k merged once; the name
    lookup joins the at most ``top`` winners, so the broadcast side is bounded.
    """
    best = (_donor_net(lines).filter(F.col("net_amount").isNotNull())
            .orderBy(F.desc("net_amount"), F.asc(CID)).limit(top))
    names = constituents.select(CID, "NAME").join(F.broadcast(best.select(CID)), CID, "left_semi")
    named = best.join(names, CID, "left")
    rank = F.row_number().over(Window.orderBy(F.desc("net_amount"), F.asc(CID)))
    return named.select(rank.cast("int").alias("donor_rank"), CID, "NAME", "net_amount", "gifts")


def giving_concentration(lines: DataFrame, percents=(1, 5, 10, 20, 50)) -> DataFrame:
    """Share of net giving from the top p percent of donors.

    Donors' totals are worked out once and checkpointed. The k-th largest donor
    is an exact order statistic of (-net, key); the top share is then one
    conditional sum - no global sort of all donors.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    donors = (_donor_net(lines).filter(F.col("net_amount") > 0)
              .select(CID, "net_amount").checkpoint(eager=True))
    totals = donors.agg(F.count(F.lit(1)).alias("n"), F.sum("net_amount").alias("t")).first()
    n, total = int(totals["n"]), totals["t"]
    schema = "top_percent int, donors bigint, amount decimal(28,2), share double"
    if n == 0:
        return spark.createDataFrame([], schema)
    ks = {p: -(-n * p // 100) for p in percents}
    ranked = donors.select(F.lit(0).alias("g"), (-F.col("net_amount")).alias("v"), F.col(CID).alias("v2"))
    cuts = order_statistics(ranked, {0: [k - 1 for k in ks.values()]})[0]

    def within(k: int):
        last = cuts[k - 1]
        return (-F.col("net_amount") < F.lit(last.value)) | (
            (-F.col("net_amount") == F.lit(last.value)) & (F.col(CID) <= F.lit(last.tie_break)))

    sums = donors.agg(*[F.sum(F.when(within(k), F.col("net_amount"))).alias(f"p{p}") for p, k in ks.items()]).first()
    rows = [(p, ks[p], sums[f"p{p}"], float(sums[f"p{p}"]) / float(total)) for p in percents]
    return spark.createDataFrame(rows, schema)


def entry_lag_by_month(lines: DataFrame, late_days: int = 30) -> DataFrame:
    """Posting lag per gift month: lines, median, 90th percentile, maximum, late lines.

    Lags are whole days, so each month reduces to a (lag, lines) histogram
    before the running counts; percentiles are the smallest lag reaching the
    share, read off that bounded histogram.
    """
    dl = distinct_lines(lines).filter(F.col(DATE).isNotNull())
    lagged = dl.select(month_text().alias("month"),
                       lag_days().alias("lag"))
    hist = lagged.groupBy("month", "lag").agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy("month").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("month")
    hist = hist.withColumn("cum", F.sum("c").over(upto)).withColumn("lines", F.sum("c").over(total))
    return hist.groupBy("month").agg(
        F.first("lines").alias("lines"),
        F.min(F.when(F.col("cum") * 2 >= F.col("lines"), F.col("lag"))).cast("int").alias("median_lag"),
        F.min(F.when(F.col("cum") * 10 >= F.col("lines") * 9, F.col("lag"))).cast("int").alias("p90_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.coalesce(F.sum(F.when(F.col("lag") > late_days, F.col("c"))), F.lit(0)).cast("bigint").alias("late_lines"))


def gift_amount_outliers(lines: DataFrame, min_gifts: int = 5, factor: int = 10) -> DataFrame:
    """Positive gifts far above the donor's median, scaled by the median absolute deviation.

    Gifts reduce to one row per donor and amount with their number, map-side
    first; exact medians are taken over these. So a donor with a tenth of all
    gifts is a few thousand rows. The gifts of the amounts found are then joined
    back on donor and amount, which spreads such a donor over the tasks.
    """
    pos = (current_gifts(lines, [CID, AMOUNT]).filter(F.col(CID).isNotNull() & (F.col(AMOUNT) > 0))
           .select("GIFT_ID", CID, AMOUNT))
    amounts = pos.groupBy(CID, AMOUNT).agg(F.count(F.lit(1)).alias("_n"))
    value = F.col(AMOUNT).cast("double")
    medians = (amounts.groupBy(CID).agg(F.sum("_n").alias("_gifts"),
                                        F.percentile(value, 0.5, F.col("_n")).alias("donor_median"))
               .filter(F.col("_gifts") >= min_gifts).drop("_gifts"))
    known = amounts.join(medians, CID)
    spreads = known.groupBy(CID).agg(
        F.percentile(F.abs(value - F.col("donor_median")), 0.5, F.col("_n")).alias("donor_mad"))
    found = (known.join(spreads, CID)
             .filter(value - F.col("donor_median") > F.lit(factor) * F.greatest("donor_mad", F.lit(1.0)))
             .select(CID, AMOUNT, "donor_median", "donor_mad"))
    return pos.join(found, [CID, AMOUNT]).select("GIFT_ID", CID, AMOUNT, "donor_median", "donor_mad")


def profile_vs_gifts_audit(constituents: DataFrame, lines: DataFrame) -> DataFrame:
    """Constituents whose recorded gift count or lifetime amount disagrees with current gifts."""
    cur = current_gifts(lines, [CID, AMOUNT]).filter(F.col(CID).isNotNull())
    per = cur.groupBy(CID).agg(F.count(F.lit(1)).alias("gift_count"),
                               F.coalesce(F.sum(AMOUNT), F.lit(0).cast("decimal(28,2)")).alias("gift_amount"))
    prof = constituents.select(
        CID, F.col("TOTAL_GIFTS").alias("profile_gifts"),
        F.when(~F.isnan("TOTAL_GIFT_AMOUNT"), F.col("TOTAL_GIFT_AMOUNT")).alias("profile_amount"))
    joined = prof.join(per, CID, "left").withColumns({
        "gift_count": F.coalesce("gift_count", F.lit(0).cast("bigint")),
        "gift_amount": F.coalesce("gift_amount", F.lit(0).cast("decimal(28,2)"))})
    count_differs = ~F.coalesce(F.col("profile_gifts") == F.col("gift_count"), F.lit(False))
    amount_differs = ~F.coalesce(
        F.round(F.col("profile_amount"), 2).cast("decimal(28,2)") == F.col("gift_amount"), F.lit(False))
    return (joined.withColumns({"count_differs": count_differs, "amount_differs": amount_differs})
            .filter(F.col("count_differs") | F.col("amount_differs"))
            .select(CID, "profile_gifts", "gift_count", "profile_amount", "gift_amount",
                    "count_differs", "amount_differs"))
