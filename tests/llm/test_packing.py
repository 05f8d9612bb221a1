"""Test sequence packing by comparing unpacked sequences with full-text tokenization."""

import os
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import jobs
from starloom.llm.packing import balance_steps, fill_windows, pack
from starloom.llm.token_ids import Encoder
from tests.llm import corpus
from tests.support import assert_same_rows, data_folder, collect_rows, run_sql

_FRAGMENTS = (
    *" \n\t\r\x1c\x85\N{NO-BREAK SPACE}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}",
    *(
        "  ",
        "\n\n",
        "word",
        "É",
        "'s",
        "'",
        "12",
        ".",
        "<",
        "修",
        "🚕",
        "\x00",
        "<|endoftext|>",
    ),
    *("ß", "×", "ł", "ɿ", "я", ",", "!", "Z", "@", "["),
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.resolve_tokenizer_path())


def encode_token_ids(tokenizer, text, *suffix_ids):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], "<u4").tobytes()


def validate_and_group_sequences(chunks):
    """Group chunks by sequence ID, asserting that they are contiguous and fit their length tier."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets and end <= sequence[
            0
        ].tier
    return sequences


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, file):
    path = os.path.join(os.path.dirname(jobs.resolve_tokenizer_path()), file)
    encoder = Encoder(spark, path)
    reference = Tokenizer.from_file(path)

    @given(
        st.lists(
            st.lists(st.sampled_from(_FRAGMENTS), max_size=20).map("".join), max_size=5
        )
    )
    @example(["ends in empty lines\n\n", "next"])
    @settings(deadline=None, max_examples=300)
    def assert_encodings_match(texts):
        assert encoder.encode([t.encode() for t in texts]) == [
            encode_token_ids(reference, t) for t in texts
        ]

    assert_encodings_match()


def test_fills_long_windows_from_shorter_tiers_before_splitting():
    windows = [
        (tier, list(map(tuple, chunks)))
        for tier, chunks in fill_windows([14, 2, 3, 3], (4, 8))
    ]
    assert windows == [
        (8, [(8, 0, 0)]),
        (8, [(6, 0, 8), (2, 1, 0)]),
        (4, [(3, 3, 0), (1, 2, 0)]),
        (4, [(2, 2, 1)]),
    ]


def test_edge_case_rows_round_trip_with_full_sequences_and_balanced_steps(
    spark, tokenizer
):
    rows = corpus.make_edge_case_rows() + [(9, "the same row " * 20, None)] * 400
    options = {"tiers": (64, 256, 128), "pool_bytes": 20_000}
    packed = pack(corpus.table(spark, rows), jobs.resolve_tokenizer_path(), **options)
    chunks = balance_steps(packed, step_tokens=1024).collect()

    def explode_tokens(doc_id, doc_tokens, ids, start=0):
        return [
            (doc_id, doc_tokens, *token)
            for token in enumerate(np.frombuffer(ids, "<u4"), start)
        ]

    documents = [(id, encode_token_ids(tokenizer, text, 1)) for id, text, _ in rows]
    expected = Counter(
        token
        for id, ids in documents
        for token in explode_tokens(id, len(ids) // 4, ids)
    )
    actual = Counter(
        t
        for c in chunks
        for t in explode_tokens(c.doc_id, c.doc_tokens, c.ids, c.start)
    )
    assert actual == expected

    sequences = validate_and_group_sequences(chunks)
    steps = defaultdict(list)
    assert list(sequences) == list(range(len(sequences)))
    assert expected.total() > 0.99 * sum(
        sequence[0].tier for sequence in sequences.values()
    )
    for sequence in sequences.values():
        steps[sequence[0].step].append(
            (sequence[0].tier, sum(chunk.length**2 for chunk in sequence))
        )
    assert list(steps) == list(range(len(steps)))
    for step, next_step in pairwise(steps.values()):
        (tier,) = {tier for tier, _ in step}
        assert max(step) <= min(next_step) and (
            len(step) * tier == 1024 or tier < next_step[0][0]
        )

    reshuffled = corpus.table(spark, rows[::-1]).repartition(5)
    assert_same_rows(
        pack(reshuffled, jobs.resolve_tokenizer_path(), **options), collect_rows(packed)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        balance_steps(
            pack(corpus.table(spark, []), jobs.resolve_tokenizer_path())
        ).count()
        == 0
    )


def test_job_packs_every_token_once_with_minimal_padding(spark, tokenizer):
    folder = data_folder("sf0.01")
    texts = run_sql("SELECT doc_id, text FROM documents", folder).fetchall()
    remaining_ids = {id: encode_token_ids(tokenizer, text, 1) for id, text in texts}
    chunks = jobs.packed_sequences(spark, folder).collect()
    for chunk in sorted(chunks, key=lambda chunk: -chunk.start):
        ids = remaining_ids[chunk.doc_id]
        remaining_ids[chunk.doc_id], chunk_ids = (
            ids[: 4 * chunk.start],
            ids[4 * chunk.start :],
        )
        assert (chunk.length, chunk.ids_crc32) == (
            len(chunk_ids) // 4,
            crc32(chunk_ids),
        )
    assert not any(remaining_ids.values())
    lengths = Counter(
        sum(chunk.length for chunk in seq)
        for seq in validate_and_group_sequences(chunks).values()
    )
    assert min(lengths[tier] for tier in (512, 1024, 2048)) > 3
    assert (
        sum(n for length, n in lengths.items() if length not in (512, 1024, 2048)) <= 3
    )
