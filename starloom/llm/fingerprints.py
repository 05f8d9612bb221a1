"""Document fingerprints as invertible Bloom lookup tables, using only built-in SQL functions.

A sketch has three rows of cells, and each paragraph digest is added to one cell in every row. A
cell holds a count and the XORs of its digests and of their checksums. Subtracting two sketches
cancels the shared paragraphs, regardless of text length. A pure cell, with a single digest, can be
decoded, and peeling that digest exposes others (Eppstein et al., "What's the Difference?", 2011).

Everything here is a column expression, so sketching and comparing need no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    forall,
    lit,
    pmod,
    raise_error,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

SKETCH_ROWS = 3
SKETCH_WIDTH = 8

_PEELING_ROUNDS = 32
_MAX_RETRIES = 12
_CELL_MARKER = -(2**63)


def paragraph_digests(text: Column) -> Column:
    """Return the distinct digests of the non-blank lines in `text`. Digests are always positive."""
    lines = split(coalesce(text, lit("")), "\n")
    paragraphs = F.filter(lines, lambda line: btrim(line, lit(" \t\v\f\r")) != "")
    return array_distinct(
        transform(paragraphs, lambda line: shiftrightunsigned(xxhash64(line), 2) + 1)
    )


def build_sketch(digests: Column, width: Column) -> Column:
    """Build `SKETCH_ROWS` * `width` cells from `digests`. A negated digest counts as a deletion.

    Entries are sorted by cell, with a marker before each cell's entries, so the cost is O(n log n).
    """

    def make_entry(cell: Column, digest: Column) -> Column:
        return struct(cell.cast("int").alias("cell"), digest.alias("digest"))

    def make_digest_entries(digest: Column) -> Column:
        buckets = [
            pmod(xxhash64(F.abs(digest), width + row), width)
            for row in range(SKETCH_ROWS)
        ]
        return array(
            *(
                make_entry(row * width + bucket, digest)
                for row, bucket in enumerate(buckets)
            )
        )

    def add_entry(cell: Column, entry: Column) -> Column:
        digest = F.abs(entry["digest"])
        return _cell(
            cell["count"] + when(entry["digest"] > 0, 1).otherwise(-1),
            cell["digests"].bitwiseXOR(digest),
            cell["checksums"].bitwiseXOR(xxhash64(digest)),
        )

    def build_cells(entries: Column) -> Column:
        def aggregate_cell(offsets: Column, cell: Column) -> Column:
            cell_entries = F.slice(
                entries, offsets[cell] + 2, offsets[cell + 1] - offsets[cell] - 1
            )
            return aggregate(cell_entries, _empty_cell(), add_entry)

        indices = sequence(lit(0), size(entries) - 1)
        return _let(
            F.filter(indices, lambda i: entries[i]["digest"] == _CELL_MARKER),
            lambda offsets: transform(
                sequence(lit(0), SKETCH_ROWS * width - 1),
                lambda cell: aggregate_cell(offsets, cell),
            ),
        )

    markers = transform(
        sequence(lit(0), SKETCH_ROWS * width),
        lambda cell: make_entry(cell, lit(_CELL_MARKER)),
    )
    entries = concat(markers, flatten(transform(digests, make_digest_entries)))
    return _let(sort_array(entries), build_cells)


def subtract_sketches(left: Column, right: Column) -> Column:
    """Subtract two sketches of equal width to get a sketch of their symmetric difference."""
    return zip_with(
        left,
        right,
        lambda a, b: _cell(
            a["count"] - b["count"],
            a["digests"].bitwiseXOR(b["digests"]),
            a["checksums"].bitwiseXOR(b["checksums"]),
        ),
    )


def decode_sketch(difference: Column) -> Column:
    """Decode a difference sketch into digests (right side negated), or null if it is overloaded."""

    def make_state(cells: Column, decoded: Column) -> Column:
        def is_pure(cell: Column) -> Column:
            return (F.abs(cell["count"]) == 1) & (
                xxhash64(cell["digests"]) == cell["checksums"]
            )

        def with_pure_digests(cells: Column) -> Column:
            pure = F.filter(cells, is_pure)
            pure = array_distinct(
                transform(pure, lambda cell: cell["count"] * cell["digests"])
            )
            return struct(
                cells.alias("cells"), pure.alias("pure"), decoded.alias("found")
            )

        return _let(cells, with_pure_digests)

    def peel_pure_cells(state: Column, _: Column) -> Column:
        remaining = subtract_sketches(
            state["cells"], build_sketch(state["pure"], _sketch_width(state["cells"]))
        )
        next_state = make_state(remaining, concat(state["found"], state["pure"]))
        return when(size(state["pure"]) == 0, state).otherwise(next_state)

    return aggregate(
        sequence(lit(1), lit(_PEELING_ROUNDS)),
        make_state(difference, array().cast("array<bigint>")),
        peel_pure_cells,
        lambda state: when(forall(state["cells"], _is_empty), state["found"]),
    )


def fingerprint(text: Column, width: int = SKETCH_WIDTH) -> Column:
    """Return a struct of a text's sketch `cells` and the `digests` used to build wider sketches."""
    return _let(
        paragraph_digests(text),
        lambda digests: struct(
            digests.alias("digests"), build_sketch(digests, lit(width)).alias("cells")
        ),
    )


def serialize_sketch(cells: Column) -> Column:
    """Serialize cells as comma-separated `count:digests:checksums`, leaving empty cells blank."""

    def serialize_cell(cell: Column) -> Column:
        parts = (
            cell["count"].cast("string"),
            F.hex(cell["digests"]),
            F.hex(cell["checksums"]),
        )
        return when(_is_empty(cell), "").otherwise(concat_ws(":", *parts))

    return array_join(transform(cells, serialize_cell), ",")


def reconcile(old: Column, new: Column) -> Column:
    """Diff two fingerprints into a struct of `removed`, `added`, `likeness` and `width`.

    Each time peeling fails, both sketches are rebuilt at four times the width with different hash
    functions; `width` is the width that succeeded. `likeness` is the Jaccard similarity of the
    paragraph sets, or 1 if both are empty.
    """

    def make_attempt(width: Column, decoded: Column) -> Column:
        return struct(width.alias("width"), decoded.alias("found"))

    def compare(pair: Column) -> Column:
        sides = pair["old"], pair["new"]

        def retry(attempt: Column, _: Column) -> Column:
            width = attempt["width"] * 4
            decoded = decode_sketch(
                subtract_sketches(
                    *(build_sketch(side["digests"], width) for side in sides)
                )
            )
            return when(attempt["found"].isNotNull(), attempt).otherwise(
                make_attempt(width, decoded)
            )

        def build_result(attempt: Column) -> Column:
            removed = F.filter(attempt["found"], lambda digest: digest > 0)
            added = transform(
                F.filter(attempt["found"], lambda digest: digest < 0), lambda d: -d
            )
            old_count = size(pair["old"]["digests"])
            similarity = try_divide(old_count - size(removed), old_count + size(added))
            changes = struct(
                sort_array(removed).alias("removed"),
                sort_array(added).alias("added"),
                coalesce(similarity, lit(1.0)).alias("likeness"),
                attempt["width"].alias("width"),
            )
            failure = raise_error("No sketch was wide enough for the difference")
            return when(attempt["found"].isNotNull(), changes).otherwise(failure)

        cells = [side["cells"] for side in sides]
        first_attempt = make_attempt(
            _sketch_width(cells[0]), decode_sketch(subtract_sketches(*cells))
        )
        return aggregate(
            sequence(lit(1), lit(_MAX_RETRIES)), first_attempt, retry, build_result
        )

    return _let(struct(old.alias("old"), new.alias("new")), compare)


def compare_versions(
    docs: DataFrame, *version_cols: str, width: int = SKETCH_WIDTH
) -> DataFrame:
    """Fingerprint `text` and each column in `version_cols`, and diff each version against `text`.

    Adds a `<column>_fingerprint` string for all of them, and `<version>_changes`, the result of
    `reconcile` against `text`. Rows are processed independently: ids may be null, duplicate rows
    get identical results, and empty input returns no rows. A null, empty or blank text has no
    paragraphs. Paragraph order and duplicate paragraphs within a text are ignored.
    """
    output_names = {
        column: f"{column}_fingerprint" for column in ("text", *version_cols)
    }
    fingerprints = {
        name: fingerprint(col(column), width) for column, name in output_names.items()
    }
    changes = {
        f"{version}_changes": reconcile(
            col(output_names["text"]), col(output_names[version])
        )
        for version in version_cols
    }
    serialized = {name: serialize_sketch(col(name)["cells"]) for name in fingerprints}
    return docs.withColumns(fingerprints).withColumns({**changes, **serialized})


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, even if `body` uses it repeatedly or inside a loop."""
    return transform(array(value), body)[0]


def _cell(count: Column, digests: Column, checksums: Column) -> Column:
    return struct(
        count.alias("count"), digests.alias("digests"), checksums.alias("checksums")
    )


def _empty_cell() -> Column:
    return _cell(lit(0), lit(0).cast("long"), lit(0).cast("long"))


def _is_empty(cell: Column) -> Column:
    return (cell["count"] == 0) & (cell["digests"] == 0) & (cell["checksums"] == 0)


def _sketch_width(cells: Column) -> Column:
    return (size(cells) / SKETCH_ROWS).cast("int")
