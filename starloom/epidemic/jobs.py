"""Jobs that process the epidemic tables in `data_dir`.

Jobs that persist output write it under `out_dir` (by default, a new subdirectory of the shared
directory), then read it back and return it.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.epidemic import analysis, etl, models, revisions, star
from starloom.epidemic.panel import (
    COUNTS,
    HAS_KEY,
    KEY,
    build_panel,
    profile_reports,
    typed,
)
from starloom.sources.stored import write_table
from starloom.sources.tables import ROW_ID, read_table
from starloom.workspace import resolve_output_folder


def epidemic_etl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest, clean, transform and load the reports, and return the fact table.

    This is the feed's main pipeline. The fact table has one row per country and date, with counts,
    7-day averages, rates per million and case fatality rate.
    """
    results = etl.run(
        spark,
        lambda: _read_reports(spark, data_dir),
        resolve_output_folder(spark, out_dir),
    )
    return results["load"].tables["fact_epidemic"].read(spark)


def epidemic_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one typed row per country and day.

    Duplicate reports are resolved by keeping the entire first row. Zero and negative counts are
    preserved.
    """
    result = etl.clean_stage(
        _read_reports(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return result.tables["cleaned"].read(spark)


def epidemic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, country count and date range of the raw reports.

    The data is profiled before cleaning, so a truncated download is easy to spot.
    """
    return profile_reports(_read_reports(spark, data_dir))


def epidemic_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension from each country's latest record.

    Names and populations change over time; only current values are kept (SCD Type 1). Surrogate
    keys are assigned in ISO code order.
    """
    return star.dim_country(build_panel(_read_reports(spark, data_dir))).table


def epidemic_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension.

    Only dates with at least one report are included. Surrogate keys are assigned in date order.
    """
    return star.dim_date(typed(_read_reports(spark, data_dir)).filter(HAS_KEY)).table


def epidemic_country_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 country dimension that tracks name and population changes.

    This supports point-in-time joins from facts to the name and population valid on their date.
    """
    history_df = star.country_history(build_panel(_read_reports(spark, data_dir)))
    return write_table(
        history_df, f"{resolve_output_folder(spark, out_dir)}/dim_country_history"
    ).read(spark)


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the typed daily cases and their free-text notes as CSV with a header row.

    Notes contain commas, quotes and line breaks. Reading the export back shows they are preserved.
    """
    export_df = typed(_read_reports(spark, data_dir)).select(
        ROW_ID, "iso_code", "location", "date", "new_cases", "notes", "received_at"
    )
    return write_table(
        export_df, f"{resolve_output_folder(spark, out_dir)}/daily_cases", "csv"
    ).read(spark)


def epidemic_revision_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the panel, merge `epidemic_revisions` into it and refresh its averages.

    Sources update and delete historical records. The latest revision per country and date takes
    precedence, and the rolling averages for the following six days are also recomputed.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    panel_table = revisions.store_panel(
        _read_reports(spark, data_dir), f"{output_dir}/panel"
    )
    revisions_df = read_table(spark, data_dir, "epidemic_revisions")
    revisions.apply_revisions(panel_table, revisions_df, f"{output_dir}/set_aside")
    return panel_table.current().selectExpr(
        *KEY, "version_id AS revision_id", *COUNTS, "new_cases_avg7"
    )


def epidemic_latest_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the countries by their latest deaths per million.

    Each measure uses its latest non-null value, so a country with a blank last report is still
    ranked.
    """
    return analysis.rank_by_latest_death_rate(
        build_panel(_read_reports(spark, data_dir))
    )


def epidemic_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing dates to each country's time series and forward-fill totals.

    Charts and cross-country aggregates need daily rows, even for countries that report weekly.
    """
    return analysis.fill_date_gaps(build_panel(_read_reports(spark, data_dir)))


def epidemic_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates with inconsistent daily and cumulative counts.

    Returns one row per country, date, measure and issue for follow-up with the data provider.
    """
    return analysis.audit_cumulative_totals(build_panel(_read_reports(spark, data_dir)))


def epidemic_continent_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the panel by continent and week.

    The rate only includes countries with both case and population data, so missing values do not
    bias it.
    """
    return analysis.aggregate_by_continent_week(
        build_panel(_read_reports(spark, data_dir))
    )


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's sustained waves.

    A wave is at least 14 days with a 7-day average of 100 or more cases per million.
    """
    return analysis.detect_waves(build_panel(_read_reports(spark, data_dir)))


def epidemic_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's 7-day case average two weeks ahead.

    Extrapolates the growth rate of the last four weeks. Countries with fewer than seven valid data
    points are excluded.
    """
    return models.forecast_cases(build_panel(_read_reports(spark, data_dir)))


def epidemic_curve_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster countries by the shape of their epidemic curves.

    Weekly cases are normalized by the country's total, so clusters reflect timing, not magnitude.
    """
    return models.cluster_case_curves(
        build_panel(_read_reports(spark, data_dir)),
        resolve_output_folder(spark, out_dir),
    )


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epidemic_daily")
