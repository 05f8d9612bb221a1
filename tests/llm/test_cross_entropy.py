"""Test cross-entropy difference scores against token-by-token reference bigram models."""

import math
from collections import Counter
from itertools import pairwise
from statistics import median

import pytest
from pyspark.sql.functions import col, lit

from starloom.llm import jobs
from starloom.llm.cross_entropy import fit_model_pair, score_cross_entropy
from tests.llm import corpus
from tests.support import data_folder, collect_rows, run_sql

BOUNDARY, UNKNOWN = "< boundary >", "< unknown >"


def bigrams(text):
    tokens = corpus.terms_and_marks((text or "").encode().lower().decode())
    return list(pairwise([BOUNDARY, *tokens, BOUNDARY]))


class BigramModel:
    def __init__(self, texts, vocabulary):
        self.vocabulary = vocabulary
        self.pairs = Counter(pair for text in texts for pair in bigrams(text))
        self.words = Counter(self.known(word) for _, word in self.pairs.elements())
        self.followers = Counter(context for context, _ in self.pairs)
        self.tokens, self.types = self.words.total(), len(self.words.keys() | {UNKNOWN})

    def known(self, word):
        return word if word in self.vocabulary else UNKNOWN

    def probability(self, context, word):
        pseudocount = self.types / (len(self.vocabulary) + 1)
        unigram_prob = (self.words[self.known(word)] + pseudocount) / (
            self.tokens + self.types
        )
        if not self.words[context]:
            return unigram_prob
        discounted_count = max(self.pairs[context, word] - 1, 0)
        return (discounted_count + self.followers[context] * unigram_prob) / self.words[
            context
        ]

    def loss(self, text):
        pairs = bigrams(text)
        return -sum(math.log(self.probability(*pair)) for pair in pairs) / len(pairs)


def test_edge_case_losses_are_independent_of_broadcast_limit(spark):
    rows = corpus.make_edge_case_rows()
    texts = [text for _, text, _ in rows]
    counts = Counter(word for text in texts for _, word in bigrams(text))
    vocabulary = {word for word, count in counts.items() if count > 1}
    target = BigramModel(
        [text for _, text, source in rows if source == "web"], vocabulary
    )
    background = BigramModel(texts, vocabulary)
    for model in (target, background):
        assert sum(
            model.probability("ka", w) for w in [*vocabulary, UNKNOWN]
        ) == pytest.approx(1)

    docs_df = corpus.table(spark, rows).withColumn("is_web", col("source") == "web")
    models = fit_model_pair(docs_df, "is_web")
    rows.append((7777, "ka text that neither model has seen, ka lo", None))
    expected = [
        (doc_id, len(bigrams(t)), target.loss(t), background.loss(t))
        for doc_id, t, _ in rows
    ]
    expected.sort(key=lambda row: repr(row[:2]))
    for broadcast_limit in (0, 200, 10**6):
        actual = collect_rows(
            score_cross_entropy(corpus.table(spark, rows), models, broadcast_limit)
        )
        actual.sort(key=lambda row: repr(row[:2]))
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        for (*_, target_loss, background_loss), row in zip(expected, actual):
            assert row[2:] == pytest.approx(
                (target_loss, background_loss, target_loss - background_loss), abs=1e-5
            )


def test_empty_input_returns_no_rows_and_empty_models_score_zero(spark):
    empty_df = corpus.table(spark, []).withColumn("trusted", lit(True))
    models = fit_model_pair(empty_df, "trusted")
    assert score_cross_entropy(empty_df, models).count() == 0
    unseen_df = corpus.table(spark, corpus.make_rows_with_ids(["a"]))
    assert score_cross_entropy(unseen_df, models).first().score == 0


def test_job_scores_low_quality_docs_well_above_unlabelled_docs(spark):
    folder = data_folder("sf0.01")
    quality = dict(run_sql("SELECT doc_id, quality FROM labels", folder).fetchall())
    scores = collect_rows(
        jobs.cross_entropy_scores(spark, folder).select("doc_id", "score")
    )
    high_quality, unlabelled, low_quality = (
        median(score for doc_id, score in scores if quality.get(doc_id) == label)
        for label in (1, None, 0)
    )
    assert high_quality < unlabelled < low_quality - 2
