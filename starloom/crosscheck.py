"""DuckDB reference queries for validating job output.

The queries live in each feed's `sql` directory and support two kinds of macro:
`@trips.clean_trips` inlines another query, and `@number(fare_amount)` parses a raw column value.
"""

import re
from importlib.resources import files

from starloom.functions.cells import MISSING_TOKENS

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_TRIM_SQL = "trim(CELL, ' ' || chr(9) || chr(10) || chr(13))"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

_CELL_MACROS = {
    "present": f"CASE WHEN CELL NOT IN ({_MISSING_TOKENS_SQL}) THEN CELL END",
    "trimmed": f"CASE WHEN {_TRIM_SQL} NOT IN ({_MISSING_TOKENS_SQL}) THEN {_TRIM_SQL} END",
    "number": (
        f"CASE WHEN regexp_full_match({_TRIM_SQL}, '{_NUMBER_PATTERN}') "
        f"AND isfinite(try_cast({_TRIM_SQL} AS DOUBLE)) THEN try_cast({_TRIM_SQL} AS DOUBLE) END"
    ),
    "date": (
        f"CASE WHEN regexp_full_match({_TRIM_SQL}, '{_DATE_PATTERN}') AND {_TRIM_SQL} >= '0001' "
        f"THEN try_cast({_TRIM_SQL} AS DATE) END"
    ),
    "time": (
        f"CASE WHEN regexp_full_match({_TRIM_SQL}, '{_DATE_PATTERN}{_TIME_PATTERN}') AND {_TRIM_SQL} >= '0001' "
        f"THEN try_cast({_TRIM_SQL} AS TIMESTAMP) END"
    ),
    "code": (
        f"CASE WHEN CELL NOT IN ({_MISSING_TOKENS_SQL}) AND split_part({_TRIM_SQL}, '.', 1) NOT IN ({_MISSING_TOKENS_SQL}) "
        f"THEN split_part({_TRIM_SQL}, '.', 1) END"
    ),
    "name_key": r"trim(regexp_replace(lower(nfc_normalize(CELL)), '[ \t\r\n]+', ' ', 'g'), ' ')",
}


def load_sql(name: str) -> str:
    """Load and expand the query `<feed>.<name>`. It expects views named after the input tables."""
    feed, query_name = name.split(".")
    return expand_macros(
        (files(f"starloom.{feed}") / "sql" / f"{query_name}.sql").read_text("utf-8")
    )


def expand_macros(sql: str) -> str:
    """Expand the value-parsing macros and subquery references in `sql`."""
    sql = re.sub(
        r"@(\w+)\(([\w.]+)\)", lambda m: _CELL_MACROS[m[1]].replace("CELL", m[2]), sql
    )
    return re.sub(r"@(\w+\.\w+)", lambda m: f"(\n{load_sql(m[1])})", sql)
