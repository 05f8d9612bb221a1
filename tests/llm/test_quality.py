"""Test the n-gram likelihood ratio and its use in importance resampling and quality filtering."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from starloom.crosscheck import load_sql
from starloom.llm import jobs
from starloom.llm.importance import resample
from starloom.llm.ngram_ratio import NgramRatio, fit_ngram_ratio, hashed_ngrams
from starloom.llm.quality_rules import apply_quality_rules
from tests.llm import corpus
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    collect_rows,
    run_sql,
)

NEUTRAL_MODEL = NgramRatio(np.zeros(16))


def test_log_weights_match_smoothed_multinomial_ratio(spark):
    def extract_ngrams(text):
        tokens = corpus.terms_and_marks(text)
        return [*tokens, *pairwise(tokens)]

    raw = ["the cat sat.", "the cat ran", "buy!! now!! buy!!", "", None]
    num_buckets = 1 << 18
    tables = (
        corpus.table(spark, corpus.make_rows_with_ids(texts))
        for texts in (raw[:2], raw)
    )
    model = fit_ngram_ratio(*tables, bits=18)
    target_counts, raw_counts = (
        Counter(n for t in texts for n in extract_ngrams(t)) for texts in (raw[:2], raw)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        target_prob = (target_counts[ngram] + num_buckets * raw_prob) / (
            target_counts.total() + num_buckets
        )
        return math.log(target_prob / raw_prob)

    test_texts = ["the cat", "buy!!", "unseen words", ""]
    sums, counts = model.log_likelihood_ratios([text.encode() for text in test_texts])
    assert sums.tolist() == pytest.approx(
        [sum(map(log_ratio, extract_ngrams(text))) for text in test_texts]
    )
    assert counts.tolist() == [3, 3, 3, 0]


def test_empty_target_gives_zero_log_ratios(spark):
    model = fit_ngram_ratio(
        corpus.table(spark, []), corpus.table(spark, corpus.make_edge_case_rows())
    )
    assert np.allclose(model.log_ratios, 0)


def test_samples_rows_in_proportion_to_weights(spark):
    log_ratios = np.zeros(1024)
    log_ratios[hashed_ngrams([b"heavy"], 10)[0]] = math.log(3)
    docs = corpus.table(spark, corpus.make_rows_with_ids(["heavy", "light"] * 10_000))
    sampled = (
        resample(docs, NgramRatio(log_ratios), 0.05).filter("kept").select("doc_id")
    )
    counts = Counter(id % 2 for (id,) in collect_rows(sampled))
    assert counts.total() == 1000 and counts[0] == pytest.approx(745, abs=45)


def test_resample_selects_top_k_of_edge_case_rows_regardless_of_partitioning(spark):
    rows = corpus.make_edge_case_rows()
    docs = corpus.table(spark, rows)
    ranked = sorted(
        resample(docs, NEUTRAL_MODEL, 0.5).collect(), key=lambda row: row["rank"]
    )
    assert Counter(row.doc_id for row in ranked) == Counter(row[0] for row in rows)
    assert [row["rank"] for row in ranked] == list(range(1, len(rows) + 1))
    assert all(
        a.gumbel_key >= b.gumbel_key and a.kept >= b.kept for a, b in pairwise(ranked)
    )
    assert sum(row.kept for row in ranked) == round(len(rows) / 2)
    assert_same_rows(
        resample(docs.repartition(5), NEUTRAL_MODEL, 0.5), map(tuple, ranked)
    )
    assert set(collect_rows(resample(docs, NEUTRAL_MODEL, 0.5, seed=1))).isdisjoint(
        map(tuple, ranked)
    )


def test_surface_metrics_on_edge_case_rows(spark):
    def compute_metrics(text):
        words = corpus.words_of(text)
        lines = [line for line in text.split("\n") if corpus.words_of(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        covered = {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
        failed = len(words) < 50 or 2 * len(covered) > len(words)
        n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
            set(lines)
        )
        return (
            len(words),
            len("".join(words)),
            n_symbols,
            n_dup_lines,
            len(covered),
            failed,
            not failed,
        )

    boundary_text = " ".join([*map(str, range(25)), *["x"] * 25])
    rows = [
        *corpus.make_edge_case_rows(100_000),
        (1, boundary_text, None),
        (2, boundary_text + " x", None),
    ]
    scored = apply_quality_rules(corpus.table(spark, rows), NEUTRAL_MODEL).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert_same_rows(
        scored, [(id, *compute_metrics(text or "")) for id, text, _ in rows]
    )


def test_quality_threshold_is_independent_of_text_length(spark):
    rng = random.Random(1)
    clean = [corpus.generate_text(rng, n_words) for n_words in (60, 3000) * 20]
    menus = [
        corpus.generate_text(rng, n_words).replace(" ", " | ")
        for n_words in (60, 3000) * 2
    ]
    docs = corpus.table(spark, corpus.make_rows_with_ids(clean + menus))
    scored = apply_quality_rules(
        docs, fit_ngram_ratio(docs.filter("doc_id < 20"), docs)
    )
    assert_same_rows(scored.filter("kept").select("doc_id"), zip(range(len(clean))))


def test_empty_input_returns_no_rows(spark):
    empty = corpus.table(spark, [])
    model = fit_ngram_ratio(empty, empty)
    assert (
        resample(empty, model, 0.5).count()
        == apply_quality_rules(empty, model).count()
        == 0
    )
    with pytest.raises(ValueError, match="share"):
        resample(empty, model, 1.5)


def test_both_jobs_keep_high_quality_and_drop_low_quality_documents(spark):
    folder = data_folder("sf0.01")
    verdicts = jobs.quality_verdicts(spark, folder)
    metrics = verdicts.drop("log_ratio", "kept")
    assert_matches_sql(
        metrics.dtypes, collect_rows(metrics), load_sql("llm.surface_measures"), folder
    )

    labels = dict(run_sql("SELECT doc_id, quality FROM labels", folder).fetchall())
    for result in (
        verdicts.filter("NOT base_failed"),
        jobs.importance_sample(spark, folder),
    ):
        confusion = Counter(
            (labels.get(row.doc_id), row.kept) for row in result.collect()
        )
        assert confusion[1, False] <= 0.02 * confusion[1, True]
        assert confusion[0, True] <= 0.2 * confusion[0, False]
        assert confusion[None, False] <= 0.2 * confusion[None, True]
