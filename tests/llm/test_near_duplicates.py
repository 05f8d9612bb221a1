"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import jobs
from starloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from starloom.llm.scratch import Scratch
from starloom.llm.set_joins import (
    find_cross_component_candidates,
    verify_candidate_pairs,
)
from starloom.llm.shingles import similarity_sketches
from starloom.operators.columns import literal_table
from tests import brute_force
from tests.llm import corpus
from tests.support import assert_same_rows, data_folder, collect_rows, run_sql


def shingles(text):
    words = corpus.words_of((text or "").encode().lower().decode())
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def is_near_duplicate(first, second):
    return bool(first) and 100 * len(first & second) >= 75 * (
        len(first) + len(second - first)
    )


def expected_classes(rows):
    docs = corpus.sorted_distinct_docs(rows)
    sets = [shingles(text) for _, text in docs]
    edges = [
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if is_near_duplicate(sets[a], sets[b])
    ]
    roots = brute_force.connected_components(range(len(docs)), edges)
    results_by_doc = {
        doc: (len(sets[n]), docs[roots[n]][0], roots[n] == n)
        for n, doc in enumerate(docs)
    }
    return [(row[0], *results_by_doc[row[:2]]) for row in rows]


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_are_dense_and_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    unions = [rng.integers(0, 2**64, size, np.uint64) for _ in range(100)]
    full_sketches = similarity_sketches(unions, 240)
    subset_sketches = similarity_sketches(
        [members[: size * 3 // 4] for members in unions], 240
    )
    assert (full_sketches < 2**63).all() and (subset_sketches < 2**63).all()
    agreement = (full_sketches == subset_sketches).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() < 1.2 * (0.75 * 0.25 / 240) ** 0.5
    assert (
        similarity_sketches([unions[0][:1], unions[0][::-1]], 240)[1]
        == full_sketches[0]
    ).all()


def test_edge_case_rows_match_brute_force(spark):
    rows = corpus.make_edge_case_rows(10_000)
    assert_same_rows(
        find_near_duplicates(corpus.table(spark, rows)), expected_classes(rows)
    )


def test_keeps_one_unchanged_row_per_cluster(cramped_spark):
    rows = corpus.make_edge_case_rows(1000)
    expected = {
        row for row, (*_, is_first) in zip(rows, expected_classes(rows)) if is_first
    }
    deduplicated = drop_near_duplicates(corpus.table(cramped_spark, rows))
    assert_same_rows(deduplicated, corpus.with_extra_columns(expected))


def test_finds_all_matches_in_buckets_skewed_by_shared_template(spark):
    rng = random.Random(8)
    template = corpus.generate_text(rng, 100)
    texts = [
        f"{template} {corpus.generate_text(rng, rng.randrange(12, 26))}"
        for _ in range(120)
    ]
    for _ in range(30):
        texts.append(corpus.with_typos(rng, texts[-1], 2))
    rows = corpus.make_rows_with_ids(rng.sample(texts, len(texts)))
    expected = expected_classes(rows)
    cluster_sizes = sorted(Counter(component for *_, component, _ in expected).values())
    assert cluster_sizes[10] == 1 and cluster_sizes[-1] > 30
    actual = find_near_duplicates(
        corpus.table(spark, rows), SimilarityConfig(bands=12, band_rows=1)
    )
    assert_same_rows(actual, expected)


def test_prefix_filtering_prunes_candidates_without_losing_cross_component_edges(spark):
    rng = random.Random(9)
    sets = [set(rng.sample(range(10), rng.randint(1, 9))) for _ in range(80)]
    sets += [{*range(100, 160), *range(1000 * n, 1000 * n + 15)} for n in range(1, 40)]
    rows = [
        (n, n % 50, len(members), sorted(members)) for n, members in enumerate(sets)
    ]
    table = literal_table(
        spark, rows, "node long, component long, size long, shingles array<long>"
    )
    with Scratch(spark) as scratch:
        pairs = find_cross_component_candidates(table, Fraction(3, 4), scratch)
        assert pairs.filter("source >= 80").isEmpty()
        edges = collect_rows(verify_candidate_pairs(pairs, table, Fraction(3, 4)))
    actual = {tuple(sorted(pair)) for pair in edges}
    pairs = combinations(range(len(sets)), 2)
    assert actual == {
        (a, b)
        for a, b in pairs
        if a % 50 != b % 50 and is_near_duplicate(sets[a], sets[b])
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(corpus.table(spark, [])).count() == 0


def test_job_assigns_every_document_to_a_cluster(spark):
    folder = data_folder("sf0.001")
    rows = run_sql("SELECT doc_id, text FROM documents", folder).fetchall()
    assert_same_rows(jobs.near_duplicates(spark, folder), expected_classes(rows))
