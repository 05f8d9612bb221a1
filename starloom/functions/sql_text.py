"""Quote identifiers and literals for expressions that are clearer as SQL strings."""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name, which may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def identifiers(names: Iterable[str]) -> str:
    """Quote column names as a comma-separated list."""
    return ", ".join(identifier(name) for name in names)


def literal(text: str) -> str:
    """Quote a string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(texts: Iterable[str]) -> str:
    """Quote string literals as a comma-separated list."""
    return ", ".join(literal(text) for text in texts)
