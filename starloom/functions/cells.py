"""Parse CSV cell strings into typed values.

Each parser takes a column name and never raises: unparseable cells become null. Spark's casts alone
are too permissive (they accept `1d`, `NaN` and a bare year), so a regex validates the value and the
cast only converts it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starloom.functions.sql_text import identifier, literal, literals

# Tokens that CSV sources use to represent missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
WHITE_SPACE = " \t\r\n"

_MISSING_TOKENS_SQL = literals(MISSING_TOKENS)
_PADDING_PATTERN = r"[ \t\r\n]*+"
_INTEGER_PATTERN = r"[+-]?\d++"
_NON_NUMERIC_CHAR_PATTERN = literal(r"[^-+.0-9eE \t\r\n]")
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+"


def is_missing(name: str) -> Column:
    """Return true where the cell is null or a missing-value token."""
    return expr(f"coalesce({_text(name)} IN ({_MISSING_TOKENS_SQL}), true)")


def present(name: str) -> Column:
    """Return the cell unchanged, or null if it is a missing-value token."""
    return expr(_null_if_missing(_text(name)))


def trim_to_null(name: str) -> Column:
    """Trim whitespace, returning null if the result is a missing-value token."""
    return expr(_null_if_missing(_trim(_text(name))))


def number(name: str) -> Column:
    """Parse the cell as a finite double, such as `.8`, `+9.5` or `1.25e1`."""
    value = f"try_cast({_text(name)} AS double)"
    return expr(
        f"CASE WHEN {_text(name)} NOT RLIKE {_NON_NUMERIC_CHAR_PATTERN} "
        f"AND abs({value}) < double('inf') THEN {value} END"
    )


def whole_number(name: str) -> Column:
    """Parse the cell as a bigint if it is a number with no fractional part: `2.0` becomes 2."""
    value = f"try_cast({_text(name)} AS double)"
    return expr(
        f"CASE WHEN {_text(name)} NOT RLIKE {_NON_NUMERIC_CHAR_PATTERN} "
        f"AND {value} % 1 = 0 AND {value} < pow(2, 63) THEN try_cast({value} AS bigint) END"
    )


def integer(name: str) -> Column:
    """Parse the cell as a bigint if it contains only digits and an optional sign."""
    return expr(
        f"CASE WHEN {_matches(name, _INTEGER_PATTERN)} THEN try_cast({_text(name)} AS bigint) END"
    )


def date(name: str) -> Column:
    """Parse the cell as a valid calendar date in `yyyy-MM-dd` format."""
    return expr(
        f"CASE WHEN {_matches(name, _DATE_PATTERN)} THEN try_cast({_text(name)} AS date) END"
    )


def time(name: str) -> Column:
    """Parse the cell as `timestamp_ntz`: a date, space or `T`, `HH:mm:ss` and up to 6 decimals."""
    return expr(
        f"CASE WHEN {_matches(name, _TIMESTAMP_PATTERN)} THEN try_cast({_text(name)} AS timestamp_ntz) END"
    )


def time_like(name: str, pattern: str, shape: str = ".*") -> Column:
    """Parse cells matching the regex `shape` as `timestamp_ntz`, using a Spark datetime `pattern`.

    The value is parsed as UTC and rebuilt as an offset from the Unix epoch, so the session time
    zone cannot shift or invalidate it.
    """
    utc_timestamp = (
        f"try_to_timestamp({_trim(_text(name))} || ' Z', {literal(pattern + ' X')})"
    )
    epoch_offset = f"INTERVAL '0.000001' SECOND * unix_micros({utc_timestamp})"
    return expr(
        f"CASE WHEN {_matches(name, shape)} THEN TIMESTAMP_NTZ '1970-01-01' + {epoch_offset} END"
    )


def code(name: str) -> Column:
    """Parse a category code by trimming and truncating at the first dot: `4.9` becomes `4`."""
    text = _text(name)
    prefix = f"substring_index({_trim(text)}, '.', 1)"
    return expr(
        f"CASE WHEN {text} NOT IN ({_MISSING_TOKENS_SQL}) THEN {_null_if_missing(prefix)} END"
    )


def missing_as_null(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in every string column."""
    return df.withColumns(
        {name: present(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def _text(name: str) -> str:
    return f"CAST({identifier(name)} AS string)"


def _trim(text: str) -> str:
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def _null_if_missing(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ({_MISSING_TOKENS_SQL}) THEN {text} END"


def _matches(name: str, pattern: str) -> str:
    anchored_pattern = rf"\A{_PADDING_PATTERN}{pattern}{_PADDING_PATTERN}\z"
    return f"{_text(name)} RLIKE {literal(anchored_pattern)}"
