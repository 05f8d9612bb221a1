"""Likelihood ratio between hashed bag-of-n-grams models of trusted (target) and raw text."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.texts import (
    TERM_AND_PUNCTUATION_BYTE_CLASSES,
    iter_text_blocks,
    merge_tokens,
    tokenize,
)

BUCKET_BITS = 14


class NgramRatio(NamedTuple):
    """Model holding ln(target probability / raw probability) per unigram/bigram hash bucket."""

    log_ratios: np.ndarray

    def log_likelihood_ratios(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum of n-gram log ratios and the n-gram count for each text."""
        buckets, row_indices = hashed_ngrams(
            texts, len(self.log_ratios).bit_length() - 1
        )
        sums = np.bincount(row_indices, self.log_ratios[buckets], len(texts))
        return sums.astype(np.float64), np.bincount(row_indices, minlength=len(texts))


def hashed_ngrams(texts: Sequence[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each unigram's and bigram's bucket and row index. Punctuation runs count as tokens."""
    unigrams = tokenize(texts, TERM_AND_PUNCTUATION_BYTE_CLASSES)
    hashes, row_indices = merge_tokens([unigrams, unigrams.ngrams(2)])
    return (hashes >> (64 - bits)).view(np.int64), row_indices


def fit_ngram_ratio(
    target_docs: DataFrame, raw_docs: DataFrame, bits: int = BUCKET_BITS
) -> NgramRatio:
    """Fit both multinomial models on their full inputs. Each task emits at most 2^`bits` counts.

    The raw model uses add-one smoothing. The target model adds the same total pseudocount in
    proportion to the raw model, so a small target shrinks ratios towards 1 and an empty target
    yields ratios of 1.
    """
    target_counts = _count_buckets(target_docs, bits)
    raw_counts = _count_buckets(raw_docs, bits)
    num_buckets = 1 << bits
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    target_probs = (target_counts + num_buckets * raw_probs) / (
        target_counts.sum() + num_buckets
    )
    return NgramRatio(np.log(target_probs / raw_probs))


def _count_buckets(docs: DataFrame, bits: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, texts in iter_text_blocks(batch["text"]):
                counts += np.bincount(
                    hashed_ngrams(texts, bits)[0], minlength=len(counts)
                )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "ngrams": counts[nonempty_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, ngrams long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["ngrams"].to_numpy(), 1 << bits
    )
