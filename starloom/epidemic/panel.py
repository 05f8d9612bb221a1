"""Build the epidemic panel (one typed row per country and date) and its derived measures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from starloom.functions import cells
from starloom.functions.ratios import per_million, percentage
from starloom.operators.columns import with_pushdown_barrier
from starloom.operators.dedup import keep_first
from starloom.operators.gates import exact_headers, require_columns
from starloom.operators.series import trailing_days
from starloom.sources.tables import ROW_ID

# The columns that every epidemic source must have.
REQUIRED_COLUMNS = (
    "iso_code",
    "location",
    "date",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "population",
)
KEY = ["iso_code", "date"]
COUNTS = ["total_cases", "new_cases", "total_deaths", "new_deaths"]
AVERAGES = {"new_cases_avg7": "new_cases", "new_deaths_avg7": "new_deaths"}
RATES = [*(f"{name}_per_million" for name in COUNTS), "case_fatality_rate"]
HAS_KEY = "iso_code IS NOT NULL AND date IS NOT NULL"


def typed(raw_df: DataFrame) -> DataFrame:
    """Parse the date and numeric columns. Missing or unparseable values become null."""
    require_columns({"epidemic reports": raw_df}, exact_headers(REQUIRED_COLUMNS))
    parsers = {
        "date": cells.date,
        **dict.fromkeys([*COUNTS, "population"], cells.number),
    }
    cols_to_parse = [
        name for name, dtype in raw_df.dtypes if dtype == "string" or name in parsers
    ]
    return raw_df.withColumns(
        {name: parsers.get(name, cells.present)(name) for name in cols_to_parse}
    )


def deduplicate_reports(
    reports_df: DataFrame, count_col: str | None = None
) -> DataFrame:
    """Keep the first typed report per country and date, without merging values from duplicates."""
    passthrough_cols = [
        name for name in (ROW_ID, "continent", "location") if name in reports_df.columns
    ]
    return keep_first(
        reports_df.select(*KEY, *passthrough_cols, *COUNTS, "population"),
        KEY,
        [ROW_ID],
        count_col,
    )


def build_panel(raw_df: DataFrame) -> DataFrame:
    """Parse raw reports, drop rows with a null key and deduplicate by country and date."""
    return deduplicate_reports(
        with_pushdown_barrier(typed(raw_df), "date").filter(HAS_KEY)
    )


def profile_reports(raw_df: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct country count and range of valid dates."""
    return typed(raw_df).selectExpr(
        "count(*) AS row_count",
        "count(DISTINCT iso_code) AS countries",
        "min(date) AS first_date",
        "max(date) AS last_date",
    )


def with_rolling_averages(panel_df: DataFrame) -> DataFrame:
    """Add trailing 7-day averages of new cases and deaths, ignoring missing days."""
    window = trailing_days(*KEY)
    return panel_df.withColumns(
        {name: avg(source_col).over(window) for name, source_col in AVERAGES.items()}
    )


def with_rates(panel_df: DataFrame) -> DataFrame:
    """Add a per-million rate for each count and the case fatality rate as a percentage."""
    rates = {f"{name}_per_million": per_million(name, "population") for name in COUNTS}
    return panel_df.withColumns(
        {**rates, "case_fatality_rate": percentage("total_deaths", "total_cases")}
    )
