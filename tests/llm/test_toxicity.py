"""Test the toxicity model on held-out texts. All insults and group names are fictional."""

import random
from collections import Counter
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pytest

from starloom.llm import jobs
from starloom.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from starloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from starloom.operators.columns import literal_table
from tests.llm import corpus
from tests.support import assert_same_rows, data_folder, collect_rows, run_sql

LABELS_SCHEMA = "doc_id bigint, toxic int"


def holdout_confusion_counts(spark, texts, labels):
    """Hold out every fourth text, train on the rest and count held-out (label, prediction) pairs."""
    docs = corpus.table(spark, corpus.make_rows_with_ids(texts))
    train_labels = literal_table(spark, enumerate(labels), LABELS_SCHEMA).filter(
        "doc_id % 4 > 0"
    )
    scored = score_toxicity(
        docs.filter("doc_id % 4 = 0"), fit_toxicity(docs, train_labels)
    )
    return Counter(
        (labels[id], predicted)
        for id, predicted in collect_rows(scored.select("doc_id", "predicted"))
    )


def test_log_odds_include_pairwise_feature_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=3), rng.normal(size=(3, 2))
    )
    first, _, third = model.factors
    log_odds = 0.3 + model.weights[0] + model.weights[2] + first @ third
    probability = model.probabilities(SparseRows.of([np.array([0, 2])]))
    assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_factorization_machine_learns_xor_where_linear_model_fails():
    features = np.random.default_rng(0).random((1000, 12)) < 0.5
    labels = (features[:, 0] ^ features[:, 1]).astype(np.float32)
    rows = [np.flatnonzero(row) for row in features]
    accuracy = {}
    holdout = SparseRows.of(rows[800:])
    for rank in (0, 4):
        model = fit_factorization_machine(rows[:800], labels[:800], 12, rank, 0.5, 0)
        accuracy[rank] = np.mean((model.probabilities(holdout) > 0.5) == labels[800:])
    assert accuracy[0] < 0.8 and accuracy[4] == 1


def test_insult_is_toxic_only_when_paired_with_target_group(spark):
    rng = random.Random(3)
    pairs = [
        (rng.choice(("grub", "wombat")), rng.choice(("Zorks", "Plims")))
        for _ in range(400)
    ]
    texts = [
        f"{corpus.generate_text(rng, 9)} “{insult}” {group}!" for insult, group in pairs
    ]
    labels = [int(pair in (("grub", "Zorks"), ("wombat", "Plims"))) for pair in pairs]
    texts = texts + [corpus.generate_text(rng, 11) for _ in range(400)]
    labels = labels + [0] * 400
    docs = corpus.table(spark, corpus.make_rows_with_ids(texts))
    train_labels = literal_table(spark, enumerate(labels), LABELS_SCHEMA).filter(
        "doc_id % 4 > 0"
    )
    scored = score_toxicity(docs, fit_toxicity(docs, train_labels, max_examples=500))
    assert_same_rows(scored.select("doc_id", "predicted"), enumerate(labels))


@pytest.mark.parametrize("words", [9, 150])
def test_learns_interaction_when_neither_term_correlates_with_label(spark, words):
    rng = random.Random(8)
    pairs = {"grub Zorks": 1, "grub Plims": 0, "wombat Zorks": 0, "wombat Plims": 1}
    texts = [
        f"{corpus.generate_text(rng, words)} {pair}"
        for pair in pairs
        for _ in range(200)
    ]
    labels = [label for label in pairs.values() for _ in range(200)]
    assert holdout_confusion_counts(spark, texts, labels) == {(1, 1): 100, (0, 0): 100}


def test_learns_insults_despite_near_duplicates_of_long_text(spark):
    rng = random.Random(4)
    long_text = " ".join(
        "".join(rng.choices(ascii_lowercase, k=8)) for _ in range(1000)
    )
    insults = ("blorg", "snurf", "gribble", "wazzle", "frump")
    texts = [f"{corpus.generate_text(rng, 30)} {insults[n % 5]}" for n in range(100)]
    texts += [corpus.generate_text(rng, 31) for _ in range(400)]
    texts += [f"{corpus.with_typos(rng, long_text, 3)} blorg" for _ in range(80)]
    labels = [1] * 100 + [0] * 400 + [1] * 80
    assert holdout_confusion_counts(spark, texts, labels) == {(1, 1): 45, (0, 0): 100}


def test_scores_edge_case_rows_and_preserves_non_toxic_rows(spark):
    rng = random.Random(6)
    clean_rows = corpus.make_edge_case_rows()
    toxic_rows = [
        (1000 + n, f"{corpus.generate_text(rng, 30)} Blorg{n % 7}.", None)
        for n in range(40)
    ]
    unlabeled_row = (None, f"{corpus.generate_text(rng, 100_000)} BLORGISH", None)
    labels = [(id, 0) for id, *_ in clean_rows] + [(id, 1) for id, *_ in toxic_rows]
    labels += [(1000, None), (5000, 1)]
    docs = corpus.table(spark, [*clean_rows, *toxic_rows, unlabeled_row])
    model = fit_toxicity(docs, literal_table(spark, labels, LABELS_SCHEMA))
    assert_same_rows(drop_toxic(docs, model), corpus.with_extra_columns(clean_rows))
    assert all(
        0 <= score <= 1
        for (score,) in collect_rows(score_toxicity(docs, model).select("score"))
    )


def test_empty_training_set_predicts_non_toxic(spark):
    empty = corpus.table(spark, [])
    model = fit_toxicity(empty, literal_table(spark, [], LABELS_SCHEMA))
    assert model.scores([b"", b"anything"]).tolist() == pytest.approx([0.1, 0.1])
    assert drop_toxic(empty, model).count() == 0


def test_job_detects_toxic_documents_in_holdout_set(spark):
    folder = data_folder("sf0.1")
    labels = dict(run_sql("SELECT doc_id, toxic FROM labels", folder).fetchall())
    rows = collect_rows(jobs.toxicity_scores(spark, folder))
    assert all(
        held_out == (crc32(str(id).encode()) % 4 == 2) for id, held_out, *_ in rows
    )
    assert all(predicted == (score >= 0.3) for *_, score, predicted in rows)
    confusion = Counter(
        (labels.get(id), predicted) for id, held_out, _, predicted in rows if held_out
    )
    assert (
        confusion[1, 0] <= 0.2 * confusion[1, 1]
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )
