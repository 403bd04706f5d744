"""Every job of the library as a function of (spark, data_dir).

``data_dir`` is a folder holding the tables as ``<table>.parquet`` datasets
(``constituents``, ``gift_summary``, ``gifts``). Jobs that persist a table take
the folder to publish it in as ``output``; without one they use a folder named
for the job inside ``spark.checkpoint.dir`` (the shared folder of the cluster).
Each run replaces the one before as a whole (see ``sources.sinks``), and
returns what it wrote. The other jobs return a lazy DataFrame for the caller to
write or collect.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from .functions.dates import DEFAULT_AS_OF
from .plans import (approx, audits, backtest, cleaning, gifts, history, matching, merging, models, portfolios, reconcile,
                    refresh, reports, rfm, suggestions, validation)
from .session import checkpoint_root, run_folder
from .sources import csv
from .sources.sinks import Version, publish, published, write_table
from .streaming import gift_stream
from .streaming.landing import land_growing_slices
from .streaming.state import BatchLog
from .sources.tables import (CONSTITUENTS_SCHEMA, GIFT_SUMMARY_SCHEMA, KEY, read_constituents, read_gift_summary,
                             read_gifts, require_unique_keys, table_path, unknown_columns)

log = logging.getLogger(__name__)


def constituents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_constituents(spark, table_path(data_dir, "constituents"))


def gift_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_gift_summary(spark, table_path(data_dir, "gift_summary"))


def gifts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_gifts(spark, table_path(data_dir, "gifts"))


def _output(spark: SparkSession, job: str, output: str | None) -> str:
    """Where a job publishes its tables."""
    return output or f"{checkpoint_root(spark)}/donorscope-tables/{job}"


def _profile_inputs(spark, data_dir):
    return constituents_table(spark, data_dir), gift_summary_table(spark, data_dir)


# ---- scoring jobs ---------------------------------------------------------

def master_table(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The master table as a lazy DataFrame (inputs checked for unique keys)."""
    constituents, summary = _profile_inputs(spark, data_dir)
    require_unique_keys({"constituents": constituents, "gift_summary": summary})
    return rfm.rfm_master(constituents, summary, as_of, unknown_columns(summary, GIFT_SUMMARY_SCHEMA))


def rfm_master(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Reconcile, score and segment; write the master table and return it."""
    return publish(master_table(spark, data_dir, as_of), _output(spark, "rfm_master", output))


def rfm_profile(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Score constituents from their own profile; report undated donors; write the table."""
    constituents = constituents_table(spark, data_dir)
    require_unique_keys({"constituents": constituents})
    log.info("%d donors have no usable last gift date", audits.profile_undated_count(constituents))
    scored = rfm.rfm_profile(constituents, as_of)
    return publish(scored, _output(spark, "rfm_profile", output))


def reconcile_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.reconcile_constituents(*_profile_inputs(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rfm.rfm_scores(*_profile_inputs(spark, data_dir), as_of)


def quintile_edges(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rfm.quintile_edges(*_profile_inputs(spark, data_dir), as_of)


def frequency_rank(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rfm.frequency_rank(*_profile_inputs(spark, data_dir), as_of)


def rfm_scores_by_type(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rfm.rfm_scores_by_type(*_profile_inputs(spark, data_dir), as_of)


# ---- approximate answers -------------------------------------------------------

def approx_quantile_edges(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return approx.approx_quantile_edges(*_profile_inputs(spark, data_dir), as_of)


def approx_rfm_scores(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return approx.approx_rfm_scores(*_profile_inputs(spark, data_dir), as_of)


def approx_donors_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_donors_by_month(gifts_table(spark, data_dir))


def heavy_hitter_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_donors(gifts_table(spark, data_dir))


def approx_median_gift_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_gift_by_fund(gifts_table(spark, data_dir))


def approx_segment_sizes(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    return approx.approx_segment_sizes(master_table(spark, data_dir), fraction)


# ---- year-end history ------------------------------------------------------------

def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment moves from the 2024 year-end run to the 2025 one, scored from gift lines."""
    constituents = constituents_table(spark, data_dir)
    require_unique_keys({"constituents": constituents})
    return history.segment_migration(constituents, gifts_table(spark, data_dir))


def segment_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Segment history over the 2021 to 2025 year-end runs; each version written out.

    With ``output``, runs already applied to that folder's history are not repeated.
    """
    constituents = constituents_table(spark, data_dir)
    require_unique_keys({"constituents": constituents})
    return history.segment_history(spark, constituents, gifts_table(spark, data_dir),
                                   output or run_folder(spark, "segment_history"))


# ---- reports over the master table -----------------------------------------

def segment_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_size_report(master_table(spark, data_dir))


def actionable_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.actionable_segment_report(master_table(spark, data_dir))


def score_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_cell_counts(master_table(spark, data_dir))


def score_sum_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_sum_histogram(master_table(spark, data_dir))


def segment_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_by_type(master_table(spark, data_dir))


def segment_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_by_state(master_table(spark, data_dir))


def segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_crosstab(rfm.profile_and_master(*_profile_inputs(spark, data_dir)))


def profile_master_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.profile_master_diff(rfm.profile_and_master(*_profile_inputs(spark, data_dir)))


# ---- audits ------------------------------------------------------------------

def undated_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.undated_donors(*_profile_inputs(spark, data_dir))


def undated_donor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.undated_donor_count(*_profile_inputs(spark, data_dir))


def orphan_summary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.orphan_summary_keys(*_profile_inputs(spark, data_dir))


def reconciliation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.reconciliation_changes(*_profile_inputs(spark, data_dir))


# ---- gift lines ----------------------------------------------------------------

def gift_intake_current(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Collapse double imports and apply corrections, and merge the result into the current gift table.

    With ``output``, gifts already in that folder's table stay unless a line posted later replaces
    them, and lines merged before change nothing. Without, the table is made of these lines alone.
    """
    lines = gifts_table(spark, data_dir)
    folder = output or run_folder(spark, "gift_intake_current")
    current, posted = gifts.merge_intake(
        lines, published(spark, folder, "gifts"), published(spark, folder, "posted"))
    with Version(spark, folder) as version:
        posted = version.write("posted", posted)
        return version.write("gifts", gifts.with_line_counts(current, posted))


def gift_summary_from_gifts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The per-constituent gift summary from current lines; written out."""
    summary = gifts.gift_summary_from_gifts(gifts_table(spark, data_dir))
    return publish(summary, _output(spark, "gift_summary_from_gifts", output))


def rfm_master_from_gifts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                          output: str | None = None) -> DataFrame:
    """Whole chain from raw lines: the summary and the master table, published together."""
    constituents = constituents_table(spark, data_dir)
    require_unique_keys({"constituents": constituents})
    with Version(spark, _output(spark, "rfm_master_from_gifts", output)) as version:
        summary = version.write("gift_summary", gifts.gift_summary_from_gifts(gifts_table(spark, data_dir)))
        return version.write("master", rfm.rfm_master(constituents, summary, as_of))


def constituents_merge_clean(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Constituents with tidy values and last gift dates from the gift lines; written out."""
    cleaned = cleaning.constituents_merge_clean(constituents_table(spark, data_dir), gifts_table(spark, data_dir))
    return publish(cleaned, _output(spark, "constituents_merge_clean", output))


def duplicate_constituents_merge(spark: SparkSession, data_dir: str, merges: DataFrame | None = None,
                                 output: str | None = None) -> DataFrame:
    """Merge constituents on file more than once; publish them with their gifts, gift summary and the merges.

    ``merges`` (CONSTITUENT_ID, group_id) are the reviewed groups; without it, all that match by name and state.
    """
    constituents = constituents_table(spark, data_dir)
    require_unique_keys({"constituents": constituents})
    lines = gifts_table(spark, data_dir)
    with Version(spark, _output(spark, "duplicate_constituents_merge", output)) as version:
        cleaned = version.write("cleaned", cleaning.constituents_merge_clean(constituents, lines))
        merges = version.write("merges", (matching.name_match_groups(cleaned) if merges is None else merges)
                               .select(KEY, "group_id"))
        moved = version.write("gifts", merging.moved_gifts(lines, merges))
        version.write("gift_summary", gifts.gift_summary_from_gifts(moved))
        return version.write("constituents", merging.merged_constituents(cleaned, merges))


def donor_file_refresh(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       output: str | None = None) -> DataFrame:
    """Everything from raw gift lines to segment reports, published together; returns the run report."""
    constituents = constituents_table(spark, data_dir)
    require_unique_keys({"constituents": constituents})
    with Version(spark, _output(spark, "donor_file_refresh", output)) as version:
        return refresh.donor_file_refresh(constituents, gifts_table(spark, data_dir), as_of, version)


def fund_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three funds for each donor that it has not supported yet."""
    return suggestions.fund_suggestions(gifts_table(spark, data_dir))


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the segments known at the start of 2025 gave in that year."""
    return backtest.segment_backtest(gifts_table(spark, data_dir))


def fundraiser_portfolios(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The master table's actionable donors, dealt evenly to two fundraisers."""
    return portfolios.fundraiser_portfolios(master_table(spark, data_dir, as_of))


def fund_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donors whose largest fund changes from one year to the next."""
    return gifts.fund_switching(gifts_table(spark, data_dir))


def duplicate_gift_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.duplicate_gift_lines(gifts_table(spark, data_dir))


def fund_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.fund_totals(gifts_table(spark, data_dir))


def gift_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.gift_size_bands(gifts_table(spark, data_dir))


def monthly_giving_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.monthly_giving_by_type(gifts_table(spark, data_dir))


def campaign_response_by_segment(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Gifts, donors and net amount per appeal campaign and master segment."""
    return reports.campaign_response_by_segment(gifts_table(spark, data_dir), master_table(spark, data_dir, as_of))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.campaign_performance(gifts_table(spark, data_dir))


def donor_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.donor_lifetime_value(gifts_table(spark, data_dir))


def donor_retention_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.donor_retention_by_year(gifts_table(spark, data_dir))


def fund_retention_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.fund_retention_by_year(gifts_table(spark, data_dir))


def first_gift_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.first_gift_cohorts(gifts_table(spark, data_dir))


def giving_streaks(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    return gifts.giving_streaks(gifts_table(spark, data_dir), year)


def lapsed_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.lapsed_reactivations(gifts_table(spark, data_dir))


def pledge_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.pledge_balances(gifts_table(spark, data_dir))


def recurring_donor_status(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    return gifts.recurring_donor_status(gifts_table(spark, data_dir), as_of)


def rolling_12m_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.rolling_12m_donors(gifts_table(spark, data_dir))


def top_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.top_donors(gifts_table(spark, data_dir), constituents_table(spark, data_dir))


def giving_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.giving_concentration(gifts_table(spark, data_dir))


def entry_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.entry_lag_by_month(gifts_table(spark, data_dir))


def gift_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.gift_amount_outliers(gifts_table(spark, data_dir))


def profile_vs_gifts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts.profile_vs_gifts_audit(constituents_table(spark, data_dir), gifts_table(spark, data_dir))


# ---- intake checks ----------------------------------------------------------------

def _split_and_write(checked: DataFrame, name: str) -> tuple[str, str]:
    """Write clean rows to a validated table and problem rows to a quarantine table."""
    folder = run_folder(spark_of(checked), name)
    write_table(validation.clean_rows(checked), f"{folder}/validated")
    write_table(validation.quarantined_rows(checked), f"{folder}/quarantine")
    return f"{folder}/validated", f"{folder}/quarantine"


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def constituent_intake_validation(spark: SparkSession, data_dir: str,
                                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Check the constituent export; write validated and quarantined rows; list problems."""
    checked = validation.constituent_problems(constituents_table(spark, data_dir), as_of)
    _, quarantine = _split_and_write(checked, "constituent_intake_validation")
    return validation.problem_list(spark.read.parquet(quarantine), [KEY])


def gift_summary_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the gift summary; quarantine problem rows (the summary itself passes on unchanged)."""
    checked = validation.summary_problems(gift_summary_table(spark, data_dir),
                                          constituents_table(spark, data_dir))
    folder = run_folder(spark, "gift_summary_validation")
    write_table(validation.quarantined_rows(checked), f"{folder}/quarantine")
    return validation.problem_list(spark.read.parquet(f"{folder}/quarantine"), [KEY])


def gift_intake_validation(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Check raw gift lines; clean lines go on to the current gift table, problem lines to quarantine."""
    checked = validation.gift_line_problems(gifts_table(spark, data_dir),
                                            constituents_table(spark, data_dir), as_of)
    folder = run_folder(spark, "gift_intake_validation")
    write_table(validation.quarantined_rows(checked), f"{folder}/quarantine")
    write_table(gifts.gift_intake_current(validation.clean_rows(checked)), f"{folder}/current_gifts")
    return validation.problem_list(spark.read.parquet(f"{folder}/quarantine"),
                                   ["GIFT_ID", "ENTERED_AT"], with_value=False, extra=["copies"])


def name_match_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.name_match_groups(constituents_table(spark, data_dir))


# ---- CSV exchange ---------------------------------------------------------------------

def constituents_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The constituent export read from CSV text with the declared schema and null tokens."""
    return csv.read_csv_typed(spark, path, CONSTITUENTS_SCHEMA)


def master_csv_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the master table as a CSV folder, replacing earlier output, and return what reads back from it."""
    master = master_table(spark, data_dir)
    folder = output or _output(spark, "master_csv_export", None)
    csv.write_csv(master, folder)
    return csv.read_csv_export(spark, folder, master.schema)


def rfm_master_from_csv(spark: SparkSession, constituents_path: str, summary_path: str, output: str,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The master job from the two CSV exports to a CSV folder at ``output``, replacing what is there.

    Columns are found by name. Those that the job doesn't know stay as text, the constituents' before the
    summary's. Returns the master table.
    """
    constituents = csv.read_csv_typed(spark, constituents_path, CONSTITUENTS_SCHEMA, keep_unknown=True)
    summary = csv.read_csv_typed(spark, summary_path, GIFT_SUMMARY_SCHEMA, keep_unknown=True)
    require_unique_keys({"constituents": constituents, "gift_summary": summary})
    master = publish(rfm.rfm_master(constituents, summary, as_of, unknown_columns(summary, GIFT_SUMMARY_SCHEMA)),
                     _output(spark, "rfm_master_from_csv", None))
    csv.write_csv(master, output)
    return master


# ---- streaming ----------------------------------------------------------------
# These jobs take a folder as ``output`` that holds their tables and progress.
# Run again with the same folder, a job goes on with the lines posted since.

def run_stream(spark: SparkSession, data_dir: str, output: str | None, job: type[gift_stream.GiftStreamJob],
               *arguments) -> gift_stream.GiftStreamJob:
    """Stream the gift lines of a folder through a job, in posting order, as far as they go."""
    folder = output or run_folder(spark, job.name)
    landed = BatchLog(f"{folder}/slices")
    found = job(f"{folder}/stream", *arguments)
    for _ in land_growing_slices(gifts_table(spark, data_dir), landed):
        found.take_available(gift_stream.gift_line_stream(spark, landed.every_path))
    return found


def gift_stream_current(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Current gift table maintained by the gift stream."""
    return run_stream(spark, data_dir, output, gift_stream.CurrentGiftStream).result(spark)


def gift_stream_summary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per-constituent gift summary maintained by the gift stream."""
    return run_stream(spark, data_dir, output, gift_stream.GiftSummaryStream).result(spark)


def gift_stream_daily_totals(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Totals per gift date over on-time lines; days are emitted once closed."""
    return run_stream(spark, data_dir, output, gift_stream.DailyTotalsStream).result(spark)


def closed_daily_totals(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Days the daily-totals stream has closed, each once, with its totals at closing."""
    return run_stream(spark, data_dir, output, gift_stream.DailyTotalsStream).closed_days(spark)


def late_gift_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Late or undated lines set aside by the daily-totals stream."""
    return run_stream(spark, data_dir, output, gift_stream.DailyTotalsStream).late_lines(spark)


def new_donor_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each constituent's first posted line, announced once."""
    return run_stream(spark, data_dir, output, gift_stream.NewDonorStream).result(spark)


def large_gift_alerts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One alert per gift reaching 10,000."""
    return run_stream(spark, data_dir, output, gift_stream.LargeGiftAlerts).result(spark)


def hourly_posting_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Distinct lines and amount per UTC hour of posting."""
    return run_stream(spark, data_dir, output, gift_stream.HourlyPostingCounts).result(spark)


def _validation_stream(spark, data_dir, as_of, output):
    return run_stream(spark, data_dir, output, gift_stream.GiftStreamValidation,
                      constituents_table(spark, data_dir), as_of)


def gift_stream_validation(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                           output: str | None = None) -> DataFrame:
    """Problems of streamed gift lines, checked against the constituent table."""
    return _validation_stream(spark, data_dir, as_of, output).result(spark)


def gift_stream_clean_lines(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                            output: str | None = None) -> DataFrame:
    """Streamed gift lines that passed validation, each once with its copies."""
    return _validation_stream(spark, data_dir, as_of, output).clean_lines(spark)


def rfm_master_incremental(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                           output: str | None = None) -> DataFrame:
    """The master table kept current from the gift stream."""
    constituents = constituents_table(spark, data_dir)
    require_unique_keys({"constituents": constituents})
    return run_stream(spark, data_dir, output, gift_stream.IncrementalMaster, constituents, as_of).result(spark)


# ---- learned scores ----------------------------------------------------------------

def rfm_kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Master-table donors clustered on their R, F and M scores."""
    return models.rfm_kmeans_clusters(master_table(spark, data_dir), k)


def lapse_propensity(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Probability that each of ``year``'s donors gives again the next year."""
    return models.lapse_propensity(gifts_table(spark, data_dir), year)


def next_year_giving_forecast(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Each recent donor's forecast net giving in the year after ``year``."""
    return models.next_year_giving_forecast(gifts_table(spark, data_dir), year)


def upgrade_propensity(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Probability that each of ``year``'s donors moves up a gift size band next year."""
    return models.upgrade_propensity(gifts_table(spark, data_dir), constituents_table(spark, data_dir), year)


def donor_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donors moving between gift size bands from each year to the next."""
    return models.donor_band_migration(gifts_table(spark, data_dir))


def missing_amount_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime amounts with missing ones filled by a learned estimate."""
    return models.missing_amount_imputation(constituents_table(spark, data_dir), gifts_table(spark, data_dir))
