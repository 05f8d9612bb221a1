"""Test paragraph set sketches against exact set differences."""

import random

from pyspark.sql.functions import array_except, col, lit, sort_array

from starloom.llm import fingerprints
from starloom.llm.fingerprints import compare_versions, paragraph_digests
from starloom.operators.columns import literal_table
from tests.llm import corpus


def paragraphs(text):
    return {line for line in (text or "").split("\n") if corpus.words_of(line)}


def lines(numbers):
    return "\n".join(map(str, numbers))


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(2)
    pairs = [(None, ""), (None, "a"), ("a\n \na", "a"), ("a\nb", "b\na"), ("a", "b")]
    pairs += [
        tuple(lines(rng.sample(range(2 * n), n)) for _ in "ab") for n in range(1, 80)
    ]
    pairs += [
        (lines(range(20_000)), lines(range(2, 20_001))),
        (lines(range(5_000)), ""),
    ]
    versions_df = literal_table(spark, pairs, "text string, new string")
    old_digests, new_digests = (
        paragraph_digests(col(name)) for name in versions_df.columns
    )
    diff_df = compare_versions(versions_df, "new").select(
        "*",
        "new_changes.*",
        sort_array(array_except(old_digests, new_digests)).alias("only_old"),
        sort_array(array_except(new_digests, old_digests)).alias("only_new"),
    )
    rows = diff_df.collect()
    for row in rows:
        before = paragraphs(row.text)
        after = paragraphs(row.new)
        assert (row.removed, row.added) == (row.only_old, row.only_new)
        assert (len(row.removed), len(row.added)) == (
            len(before - after),
            len(after - before),
        )
        assert row.likeness == (
            len(before & after) / len(before | after) if before | after else 1
        )
        assert (row.text_fingerprint == row.new_fingerprint) == (before == after)
    small_change_in_long_text, large_change = rows[-2:]
    assert (
        small_change_in_long_text.width
        == fingerprints.SKETCH_WIDTH
        < large_change.width
    )


def test_overloaded_sketch_decodes_to_null_instead_of_partial_result(spark):
    sketch = fingerprints.build_sketch(paragraph_digests(lit(lines(range(50)))), lit(4))
    assert spark.range(1).select(fingerprints.decode_sketch(sketch)).first()[0] is None


def test_compares_edge_case_rows_without_python_udfs_or_shuffle(spark):
    rows = corpus.make_edge_case_rows()
    for input_rows in (rows, []):
        docs_df = corpus.table(spark, input_rows).selectExpr(
            "*", "text AS new", "0 AS new_changes"
        )
        diff_df = compare_versions(docs_df, "new")
        actual = diff_df.collect()
        assert [row.new_changes.likeness for row in actual] == [1] * len(input_rows)
        text_fingerprints = {(row.text, row.text_fingerprint) for row in actual}
        assert len(text_fingerprints) == len({text for _, text, _ in input_rows})
        plan = diff_df._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
