"""Test text batching and tokenization."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import texts
from tests.llm import corpus

_TEXTS = st.lists(st.text("ab.é修\x00 \n\v ", max_size=60), max_size=6)


@given(_TEXTS, st.booleans())
@settings(deadline=None)
def test_token_hashes_match_iff_tokens_are_equal(strings, split_punctuation):
    split = corpus.terms_and_marks if split_punctuation else corpus.words_of
    byte_classes = (
        texts.TERM_AND_PUNCTUATION_BYTE_CLASSES
        if split_punctuation
        else texts.WORD_BYTE_CLASSES
    )
    expected = [
        (row, token) for row, text in enumerate(strings) for token in split(text)
    ]
    hashes, rows = texts.tokenize([text.encode() for text in strings], byte_classes)
    assert rows.tolist() == [row for row, _ in expected]
    pairs = {
        (token, token_hash) for (_, token), token_hash in zip(expected, hashes.tolist())
    }
    assert len(pairs) == len({token for token, _ in pairs}) == len(set(hashes.tolist()))


def test_long_word_hash_depends_on_chunk_order():
    words = [
        b"a" * 8 + first * 8 + second * 8
        for first, second in ((b"b", b"c"), (b"c", b"b"))
    ]
    assert len(set(texts.tokenize(words).hashes)) == 2


def test_ngrams_do_not_cross_text_boundaries():
    bigrams = texts.tokenize([b"a b a b", b"a", b"", b"b a"]).ngrams(2)
    assert bigrams.rows.tolist() == [0, 0, 0, 3]
    first, second, third, fourth = bigrams.hashes
    assert first == third != second == fourth


def test_blocks_cover_sliced_column_without_splitting_texts():
    column = pa.array(["skipped", "a" * 25, None, "b", "c" * 9, "d"])[1:]
    blocks = list(texts.iter_text_blocks(column, 10))
    assert [text for _, block in blocks for text in block] == [
        b"a" * 25,
        b"",
        b"b",
        b"c" * 9,
        b"d",
    ]
    assert [(rows.start, rows.stop) for rows, _ in blocks] == [(0, 1), (1, 4), (4, 5)]
    assert not list(texts.iter_text_blocks(column[:0]))
