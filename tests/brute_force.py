"""Brute-force Python reference implementations to test the library against."""

import math
import re
from collections.abc import Hashable, Iterable
from datetime import date, datetime

import numpy as np

# Tokens treated as missing, and the whitespace trimmed from numbers and timestamps.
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


def present(cell: str | None) -> str | None:
    return None if cell in MISSING_TOKENS else cell


def _parse_if_matches(pattern: str, cell: str | None, convert):
    text = (cell or "").strip(WHITE_SPACE)
    try:
        return convert(text) if re.fullmatch(pattern, text, re.ASCII) else None
    except ValueError:
        return None


def number(cell: str | None) -> float | None:
    value = _parse_if_matches(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell, float)
    return value if value is not None and math.isfinite(value) else None


def whole_number(cell: str | None) -> int | None:
    value = number(cell)
    is_int64 = value is not None and value.is_integer() and -(2**63) <= value < 2**63
    return int(value) if is_int64 else None


def integer(cell: str | None) -> int | None:
    value = _parse_if_matches(r"[+-]?\d+", cell, int)
    return value if value is not None and -(2**63) <= value < 2**63 else None


def day(cell: str | None) -> date | None:
    return _parse_if_matches(r"\d{4}-\d\d-\d\d", cell, date.fromisoformat)


def time(cell: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    return _parse_if_matches(pattern, cell, datetime.fromisoformat)


def code(cell: str | None) -> str | None:
    return present(cell) and present(cell.strip(WHITE_SPACE).split(".")[0])


def parse_csv_lines(content: str | None) -> list[list[str]]:
    """Parse CSV text character by character into lists of fields, including the header."""
    text = (content or "").removeprefix("\ufeff")
    lines, pos = [], 0
    while pos < len(text):
        start = pos
        fields = [""]
        at_field_start = True
        in_quotes = False
        while pos < len(text) and (
            in_quotes or not text.startswith(("\n", "\r\n"), pos)
        ):
            char, can_open_quote = text[pos], at_field_start
            at_field_start = char == "," and not in_quotes
            if in_quotes and text.startswith('""', pos):
                fields[-1] += '"'
                pos += 1
            elif char == '"' and (in_quotes or can_open_quote):
                in_quotes = not in_quotes
            elif at_field_start:
                fields.append("")
            else:
                fields[-1] += char
            pos += 1
        if pos > start:
            lines.append(fields)
        pos += 2 if text.startswith("\r\n", pos) else 1
    return lines


def parse_csv_dicts(content: str | None) -> list[dict[str, str | None]]:
    """Parse CSV records into dicts keyed by header, using the first of any duplicate columns."""
    header, *records = parse_csv_lines(content) or [[]]
    padded = [record + [""] * len(header) for record in records]
    return [
        {name: present(fields[header.index(name)]) for name in header}
        for fields in padded
    ]


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for u, v in edges:
        merged = components[u] | components[v]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def page_rank(weights: dict[tuple, int], damping: float = 0.85) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights.get((a, b), 0) for b in nodes] for a in nodes], float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transitions = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 512)[0].tolist()))


def shortest_paths(costs: dict[tuple, float]) -> dict[tuple, tuple[float, int]]:
    """Return the minimum (cost, hops) for every connected pair, using Floyd-Warshall."""
    shortest = {edge: (cost, 1) for edge, cost in costs.items()}
    for via in sorted({node for edge in costs for node in edge}):
        incoming = [(a, path) for (a, b), path in shortest.items() if b == via]
        outgoing = [(b, path) for (a, b), path in shortest.items() if a == via]
        for source, in_path in incoming:
            for target, out_path in outgoing:
                candidate = (in_path[0] + out_path[0], in_path[1] + out_path[1])
                if source != target:
                    shortest[source, target] = min(
                        shortest.get((source, target), candidate), candidate
                    )
    return shortest


def trim_outliers(values: list[float]) -> tuple[list[float], int]:
    """Iteratively remove IQR outliers; return the inliers and how many passes removed values."""
    q1, q3 = np.quantile(values, [0.25, 0.75])
    inliers = [
        value
        for value in values
        if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
    ]
    if len(inliers) == len(values):
        return inliers, 0
    inliers, passes = trim_outliers(inliers)
    return inliers, passes + 1


def fitted_values(features: list[tuple], targets: list[float]) -> list[float]:
    design = np.column_stack([np.ones(len(targets)), features])
    design /= np.linalg.norm(design, axis=0)
    return (design @ np.linalg.lstsq(design, targets, rcond=1e-12)[0]).tolist()
