"""Split CSV content stored in a string column into records and fields.

Spark's CSV reader needs files with one shared header, and `from_csv` needs one record per row.
Source files each have their own header and may contain quoted line breaks, so they are parsed here
with regular expressions in the JVM. Every repeated group is possessive, so matching takes linear
time and constant stack space regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, lit, size

from starloom.functions.sql_text import identifier, literal

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
# A quote opens a quoted field only at the start of a line or after a comma.
_LINE = literal(rf'(?:[^"\r\n]+|(?<![^,\n])"{_QUOTED_TEXT}"?|"|\r(?!\n))++')
_FIELD_AFTER_COMMA = literal(f',((?:"{_QUOTED_TEXT}"?+)?+[^,]*)')
_QUOTED_FIELD_PARTS = literal(rf'(?s)\A"({_QUOTED_TEXT})"?+(.*+)')


def lines(body: str) -> Column:
    """Return a file's header and records in order, skipping empty lines."""
    return expr(f"regexp_extract_all({_strip_bom(body)}, {_LINE}, 0)")


def header_line(body: str) -> Column:
    """Return the first non-empty line, or null if there is none."""
    return expr(f"regexp_substr({_strip_bom(body)}, {_LINE})")


def record_count(body: str) -> Column:
    """Count the records, excluding the header."""
    return greatest(size(lines(body)) - 1, lit(0)).cast("bigint")


def split_fields(line: str) -> Column:
    """Split a header or record into fields and unquote them.

    Most lines have no quotes, or quote every field with no embedded quotes, and need only a split.
    """
    text = identifier(line)
    inner_text = f"substr({text}, 2, length({text}) - 2)"
    return expr(f"""
        CASE WHEN NOT contains({text}, '"') THEN split({text}, ',')
        WHEN {text} LIKE '"%"' AND NOT contains(replace({inner_text}, '","', ''), '"')
            THEN split({inner_text}, '","')
        ELSE transform(
            regexp_extract_all(concat(',', {text}), {_FIELD_AFTER_COMMA}, 1),
            field -> CASE
                WHEN NOT startswith(field, '"') THEN field
                WHEN locate('"', field, 2) = length(field) THEN substr(field, 2, length(field) - 2)
                ELSE concat(
                    replace(regexp_extract(field, {_QUOTED_FIELD_PARTS}, 1), '""', '"'),
                    regexp_extract(field, {_QUOTED_FIELD_PARTS}, 2))
            END)
        END""")


def _strip_bom(body: str) -> str:
    text = f"coalesce({identifier(body)}, '')"
    return f"if(startswith({text}, {literal(_BYTE_ORDER_MARK)}), substr({text}, 2), {text})"
