"""Word shingling, fast similarity sketches and LSH banding."""

from collections.abc import Sequence

import numpy as np

from starloom.llm.arrays import GOLDEN_RATIO, mark_group_starts, mix64
from starloom.llm.texts import Tokens, tokenize

_ROUND_SHIFT = 52


def shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct word shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields one shingle containing all of them. A text
    with no words yields none.
    """
    tokens = tokenize([text.lower() for text in texts])

    def split_by_text(flat_tokens: Tokens) -> list[np.ndarray]:
        return np.split(
            flat_tokens.hashes,
            np.searchsorted(flat_tokens.rows, np.arange(1, len(texts))),
        )

    def build_shingle_set(
        word_hashes: np.ndarray, ngram_hashes: np.ndarray
    ) -> np.ndarray:
        if 0 < len(word_hashes) < shingle_size:
            return (
                Tokens(word_hashes, np.zeros(len(word_hashes), int))
                .ngrams(len(word_hashes))
                .hashes
            )
        ngram_hashes = np.sort(ngram_hashes)
        return ngram_hashes[mark_group_starts(ngram_hashes)]

    return list(
        map(
            build_shingle_set,
            split_by_text(tokens),
            split_by_text(tokens.ngrams(shingle_size)),
        )
    )


def similarity_sketches(sets: Sequence[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute a similarity sketch of `num_bins` values for each set, one row per set.

    Two sketches match in a given bin with probability equal to their sets' Jaccard similarity.

    In each of the first `num_bins` rounds, every element is hashed to a bin and a value, and each
    bin keeps the minimum value from its earliest round. Each of the next `num_bins` rounds sends
    all elements to a single bin, so every bin gets filled. The match rate of two sketches is
    concentrated as if the bins were independent (Dahlgaard, Knudsen and Thorup, "Fast Similarity
    Sketching", 2017). A set exits early once its bins are filled, which takes one round for a
    large set. Rounds run in batches of doubling size.
    """
    empty_sentinel = np.iinfo(np.uint64).max
    sketches = np.full((len(sets), num_bins), empty_sentinel)
    elements = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    start_round = 0
    while len(elements) and start_round < 2 * num_bins:
        rounds = np.arange(
            start_round, min(max(2 * start_round, 1), 2 * num_bins), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + rounds * GOLDEN_RATIO)
        bins = (hashes >> 32) * np.uint64(num_bins) >> 32
        is_fill_round = rounds[:, 0] >= num_bins
        bins[is_fill_round] = rounds[is_fill_round] - np.uint64(num_bins)
        values = rounds << _ROUND_SHIFT | (hashes << 32 | hashes >> 32) >> (
            64 - _ROUND_SHIFT
        )
        np.minimum.at(
            sketches.ravel(),
            (rows * num_bins + bins.view(np.int64)).ravel(),
            values.ravel(),
        )
        unfilled = (sketches == empty_sentinel).any(axis=1)[rows]
        elements = elements[unfilled]
        rows = rows[unfilled]
        start_round = start_round + len(rounds)
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each sketch into `num_bands` equal bands and hash each one, salted by position."""
    salted_hashes = mix64(
        sketches + np.arange(sketches.shape[1], dtype=np.uint64) * GOLDEN_RATIO
    )
    return salted_hashes.reshape(len(sketches), num_bands, -1).sum(axis=2)
