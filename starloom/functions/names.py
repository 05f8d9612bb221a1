"""Normalize name variants into consistent matching keys."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starloom.functions.cells import WHITE_SPACE
from starloom.functions.sql_text import identifier, literal


def normalize_name(name: str) -> Column:
    """Normalize a name to lowercase Unicode NFC, trimming and collapsing whitespace.

    Spark has no normalization function, but it ships ICU for its collations; calling that keeps
    the work in the JVM. ASCII names are already in NFC and skip the call.
    """
    text = identifier(name)
    nfc_text = (
        f"if(octet_length({text}) > length({text}), "
        f"reflect('com.ibm.icu.text.Normalizer', 'compose', {text}, false), {text})"
    )
    whitespace_pattern = literal(f"[{WHITE_SPACE}]+")
    return expr(f"trim(regexp_replace(lower({nfc_text}), {whitespace_pattern}, ' '))")
