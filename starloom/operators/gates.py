"""Input validation that fails a run before any writes. Each check reports all its errors at once."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

MIN_ROWS = 100

# Maps each required column to its accepted header names.
AcceptedHeaders = Mapping[str, Sequence[str]]


class GateError(ValueError):
    """Raised when an input fails validation."""


def exact_headers(columns: Iterable[str]) -> AcceptedHeaders:
    """Map each required column to its own name as the only accepted header."""
    return {name: (name,) for name in columns}


def require_columns(
    tables: Mapping[object, DataFrame], required: AcceptedHeaders
) -> None:
    """Raise unless every table has an accepted header (case-sensitive) for each required column."""
    errors = []
    for table_name, df in tables.items():
        missing_cols = [
            name
            for name, headers in required.items()
            if not set(headers) & {*df.columns}
        ]
        if missing_cols:
            errors.append(f"{table_name} lacks the columns {', '.join(missing_cols)}")
    _raise_if_invalid(errors)


def require_rows(tables: Mapping[object, DataFrame], min_rows: int = MIN_ROWS) -> None:
    """Raise unless every table has at least `min_rows` rows. Counting stops at `min_rows`."""
    errors = []
    for table_name, df in tables.items():
        row_count = len(df.select().take(min_rows))
        if row_count < min_rows:
            errors.append(
                f"{table_name} has {row_count} rows, fewer than the {min_rows} required"
            )
    _raise_if_invalid(errors)


def _raise_if_invalid(errors: list[str]) -> None:
    if errors:
        raise GateError("; ".join(errors))
