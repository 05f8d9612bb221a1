"""Test repeated-substring removal against a brute-force index of all sliding windows."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import jobs
from starloom.llm.repeats import find_repeats, remove_repeats
from starloom.llm.suffix_arrays import SuffixArray, find_anchored_runs
from tests.llm import corpus
from tests.support import assert_same_rows, data_folder, run_sql

_PIECE = st.text("ab\x00", min_size=12, max_size=90).map(str.encode)
_PIECES = st.lists(_PIECE, min_size=1, max_size=4)


def expected_spans(rows, min_bytes, keep_first):
    """Return the byte ranges to remove for each distinct (ID, text) pair."""

    def hash_windows(text):
        content = (text or "").encode()
        return [
            hash(content[start : start + min_bytes])
            for start in range(len(content) - min_bytes + 1)
        ]

    counts = Counter(w for row in rows for w in hash_windows(row[1]))
    seen = set()
    spans = {}
    for id, text in corpus.sorted_distinct_docs(rows):
        covered = bytearray(len((text or "").encode()))
        for start, window_hash in enumerate(hash_windows(text)):
            if window_hash in seen or (not keep_first and counts[window_hash] > 1):
                covered[start : start + min_bytes] = b"\x01" * min_bytes
            seen.add(window_hash)
        runs = [
            list(run)
            for hit, run in groupby(range(len(covered)), covered.__getitem__)
            if hit
        ]
        spans[id, text] = [(run[0], run[-1] + 1) for run in runs]
    return spans


def assert_finds_repeats(spark, rows, min_bytes, keep_first, **options):
    docs = corpus.table(spark, rows)
    actual = find_repeats(docs, min_bytes, keep_first, **options)
    assert sorted(actual.columns) == sorted(docs.columns)
    actual, expected = actual.collect(), expected_spans(rows, min_bytes, keep_first)
    assert Counter(row[:3] for row in actual) == Counter(rows)
    for row in actual:
        assert list(map(tuple, row.spans)) == expected[row.doc_id, row.text]


@given(_PIECES, st.integers(1, 12))
@settings(deadline=None)
def test_longest_factors_match_brute_force(segments, depth):
    suffixes = [s[n : n + depth] for s in segments for n in range(len(s) - depth + 1)]

    def max_prefix_length(suffix, others):
        return max(
            (len(commonprefix([suffix, other])) for other in set(others)), default=0
        )

    suffix_array = SuffixArray(segments, depth)
    expected_previous = [
        max_prefix_length(suffix, suffixes[:n]) for n, suffix in enumerate(suffixes)
    ]
    expected_next = [
        max_prefix_length(suffix, suffixes[n + 1 :])
        for n, suffix in enumerate(suffixes)
    ]
    assert suffix_array.longest_previous_factors().tolist() == expected_previous
    assert suffix_array.longest_next_factors().tolist() == expected_next


@given(_PIECES, st.integers(1, 12), st.integers(0, 11))
@settings(deadline=None)
def test_runs_cover_each_suffix_once_and_equal_suffixes_share_an_anchor(
    segments, depth, length_delta
):
    runs = find_anchored_runs(segments, depth, max(depth - length_delta, 1))
    positions, anchors = [], {}
    for segment_index, start, end, anchor, occurrences in zip(*runs):
        suffixes = [segments[segment_index][n : n + depth] for n in range(start, end)]
        positions += [(segment_index, n) for n in range(start, end)]
        assert all(anchors.setdefault(suffix, anchor) == anchor for suffix in suffixes)
        assert occurrences > 1 or len(set(suffixes)) == len(suffixes)
    assert positions == [
        (i, n) for i, text in enumerate(segments) for n in range(len(text) - depth + 1)
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_edge_case_rows_match_brute_force(spark, keep_first):
    assert_finds_repeats(spark, corpus.make_edge_case_rows(), 200, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_splits_oversized_buckets_without_losing_matches(cramped_spark, keep_first):
    rng = random.Random(4)
    phrase = "".join(rng.choices("abcdefgh", k=35))
    texts = [
        phrase.join("".join(rng.choices("xy", k=12)) for _ in range(4))
        for _ in range(60)
    ]
    assert_finds_repeats(
        cramped_spark,
        corpus.make_rows_with_ids(texts),
        36,
        keep_first,
        bucket_suffixes=12,
    )


def test_removes_later_occurrences_at_character_boundaries_and_drops_emptied_rows(
    spark,
):
    # In UTF-8, "é" and "è" share their first byte; "ü" and "ļ" share their last.
    texts = [
        "1 üshared passageé",
        "2 ļshared passageè",
        "shared passage",
        "shared",
        "",
        None,
    ]
    deduplicated = remove_repeats(
        corpus.table(spark, corpus.make_rows_with_ids(texts)), min_bytes=10
    )
    expected = corpus.make_rows_with_ids([texts[0], "2 ļè", *texts[2:]])
    assert_same_rows(
        deduplicated, corpus.with_extra_columns(expected[:2] + expected[3:])
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(corpus.table(spark, [])).count() == 0


def test_job_reports_removal_stats_and_checksum_per_document(spark):
    folder = data_folder("sf0.001")
    rows = run_sql("SELECT doc_id, text FROM documents", folder).fetchall()
    expected = []
    for (id, text), spans in expected_spans(rows, 200, keep_first=False).items():
        remaining = bytearray(text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        size = len(text.encode())
        expected.append(
            (id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        )
    assert_same_rows(jobs.repeated_passages(spark, folder), expected)
