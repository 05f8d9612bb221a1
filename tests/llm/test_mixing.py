"""Test apportionment against a seat-by-seat reference, and the resulting source mixes."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import jobs, mixing
from starloom.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from starloom.llm.mixing import SourceStreams, plan_mix
from tests.llm import corpus
from tests.support import assert_same_rows, data_folder, collect_rows, run_sql


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 25)), max_size=6),
    st.integers(0, 90),
)
@settings(deadline=None, max_examples=300)
def test_sainte_lague_allocates_seats_by_highest_quotient(parties, seats):
    votes = [vote for vote, _ in parties]
    caps = [cap for _, cap in parties]
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            i for i, vote in enumerate(votes) if vote and allocated[i] < caps[i]
        ]:
            allocated[
                max(eligible, key=lambda i: Fraction(votes[i], 2 * allocated[i] + 1))
            ] += 1
    assert apportion_sainte_lague(votes, seats, caps) == allocated


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_capped_shares(
        Fraction(100), [5, 3, 1, 1, 0], [10, 40, 99, 99, 9]
    ) == [10, 40, 25, 25, 0]
    assert allocate_capped_shares(Fraction(100), [1, 1], [10, 20]) == [10, 20]


def test_shards_are_balanced_and_preserve_source_proportions():
    sizes = {"web": 10**13, "books": 10**12, "code": 10**9, "unweighted": 10**9}
    plan = plan_mix(sizes, {"web": 7, "books": 2, "code": 1}, budget=0.5, shards=50)
    assert plan.targets["code"] == 2 * 10**9 and plan.targets["unweighted"] == 0
    assert plan.targets["web"] / plan.targets["books"] == Fraction(7, 2)
    shard_totals = [sum(quotas) for quotas in zip(*plan.quotas.values())]
    assert max(shard_totals) - min(shard_totals) <= 1
    for source, quotas in plan.quotas.items():
        target_blocks = plan.targets[source] / plan.block_words
        assert abs(sum(quotas) - target_blocks) < 1 and all(
            abs(n - target_blocks / 50) < 2 for n in quotas
        )
    with pytest.raises(ValueError, match="negative"):
        plan_mix(sizes, {"web": -1})


def test_edge_case_mix_meets_word_targets_and_is_deterministic(spark, cramped_spark):
    rows = [*corpus.make_edge_case_rows(3000), (5, None, "blank")]
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(corpus.words_of(text))
    streams = SourceStreams(corpus.table(spark, rows))
    assert streams.sizes == sizes and list(streams.sizes) == [
        "Books",
        "blank",
        "web",
        "é",
        None,
    ]

    plan = plan_mix(
        sizes, {"Books": 5, "blank": 1, "web": 1, "é": 1, None: 1}, 1.2, shards=7
    )
    columns = "doc_id", "text", "source", "size", "taken"
    shares = collect_rows(streams.shares(plan).select(*columns))
    assert Counter(share[:3] for share in shares) == Counter(rows)
    for source, target in plan.targets.items():
        source_shares = [
            (size, sampled)
            for _, _, name, size, sampled in shares
            if name == source and size
        ]
        assert (
            abs(sum(sampled for _, sampled in source_shares) - target)
            <= plan.block_words
        )
        epochs = [sampled / size for size, sampled in source_shares] or [0]
        assert (
            max(epochs) <= min(2, min(epochs) + 1)
            and sum(n % 1 > 0 for n in epochs) <= 1
        )

    reordered_df = corpus.table(cramped_spark, rows[::-1]).repartition(3)
    assert_same_rows(SourceStreams(reordered_df).shares(plan).select(*columns), shares)
    assert set(
        collect_rows(SourceStreams(reordered_df, 1).shares(plan).select(*columns))
    ) != set(shares)

    expected_docs = [
        row[:3] for row in shares for _ in range(int(row[4] / max(row[3], 1) + 0.5))
    ]
    assert_same_rows(streams.documents(plan), corpus.with_extra_columns(expected_docs))

    words_by_shard = Counter()
    words_by_doc = Counter()
    expected_words = Counter()
    for piece in streams.pieces(plan).collect():
        assert 0 <= piece.first_word <= len(corpus.words_of(piece.text)) - piece.n_words
        words_by_shard[piece.source, piece.shard] += piece.n_words
        words_by_doc[piece.doc_id, piece.text] += piece.n_words
    for doc_id, text, *_, sampled in shares:
        expected_words[doc_id, text] += sampled
    assert words_by_doc == expected_words
    for source, quotas in plan.quotas.items():
        assert [
            -(-words_by_shard[source, shard] // plan.block_words) for shard in range(7)
        ] == quotas


def test_samples_only_words_assigned_to_a_shard(spark, monkeypatch):
    original_shard_ranges = mixing._shard_ranges
    monkeypatch.setattr(
        mixing,
        "_shard_ranges",
        lambda *args: original_shard_ranges(*args).filter("shard != 1"),
    )
    streams = SourceStreams(
        corpus.table(spark, corpus.make_rows_with_ids(["ka lo mi to ra"] * 8))
    )
    plan = plan_mix(streams.sizes, {"web": 1}, shards=4)
    sampled = dict(collect_rows(streams.shares(plan).select("doc_id", "taken")))
    assert Counter(sampled.values()) == {5: 6, 0: 2}
    assert_same_rows(
        streams.documents(plan).select("doc_id"),
        [(doc_id,) for doc_id in sampled if sampled[doc_id]],
    )


def test_empty_input_returns_no_rows(spark):
    streams = SourceStreams(corpus.table(spark, []))
    plan = jobs.plan_standard_mix(streams)
    for sample_fn in (streams.shares, streams.documents, streams.pieces):
        assert sample_fn(plan).count() == 0


def test_standard_mix_meets_targets(spark):
    folder = data_folder("sf0.01")
    sources = dict(run_sql("SELECT doc_id, source FROM documents", folder).fetchall())
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate(sorted(set(sources.values())))
    }
    sampled = Counter()
    for doc_id, size, source_size, target, words in collect_rows(
        jobs.source_mix(spark, folder)
    ):
        assert 0 <= words <= 2 * size
        sampled[sources.pop(doc_id), source_size, target] += words
    assert not sources
    assert all(
        words == pytest.approx(target, rel=0.005)
        for (*_, target), words in sampled.items()
    )
    assert sum(target for *_, target in sampled) == pytest.approx(
        1.5 * sum(n for _, n, _ in sampled)
    )
    words_per_weight = max(target / weights[source] for source, _, target in sampled)
    assert all(
        t == pytest.approx(min(2 * size, words_per_weight * weights[s]))
        for s, size, t in sampled
    )
