"""Toxicity scoring with a factorization machine over hashed terms.

Pairwise interactions let the model learn that an insult combined with a group name is toxic even
when neither is on its own. Features are binary indicators of a text's lowercased terms and stems.
"""

import re
from collections.abc import Iterable, Sequence
from tempfile import TemporaryFile
from typing import BinaryIO, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from starloom.llm.arrays import mark_group_starts
from starloom.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from starloom.llm.scratch import Scratch
from starloom.llm.texts import (
    TERM_BYTE_CLASSES,
    merge_tokens,
    compute_text_columns,
    token_stems,
    tokenize,
)

THRESHOLD = 0.3
MAX_EXAMPLES = 50_000
STEM_BYTES = (4, 5, 6, 7, 8)

_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS

# Latin-1, general and CJK punctuation and spaces, which delimit terms like ASCII punctuation.
_UNICODE_PUNCTUATION = re.compile(rb"\xc2[\xa0-\xbf]|\xe2[\x80\x81].|\xe3\x80.")


class ToxicityModel(NamedTuple):
    """A fitted `machine` and its `features`: sorted hash buckets with a nonzero weight or factor."""

    features: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        feature_mask = np.zeros(_BUCKETS, bool)
        feature_mask[self.features] = True
        return self.machine.probabilities(
            _extract_features(texts).within(feature_mask)
        ).round(9)


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    rank: int = 8,
    penalty: float = 0.25,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the texts of at most `max_examples` rows of `labels_df` (`doc_id`, `toxic`).

    Spark hashes every term and stem into one of 2^20 buckets, all of which are used in training.
    Examples are spilled to a local temporary file, at four bytes per bucket in each text.

    Label rows containing nulls are ignored. Duplicate texts become one example with their mean
    label. With no training examples, every text scores 0.1.
    """
    valid_labels_df = labels_df.select("doc_id", col("toxic").cast("float")).dropna()
    sample_df = valid_labels_df.orderBy(xxhash64(lit(seed), "doc_id"), "toxic").limit(
        max_examples
    )
    labelled_df = docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    deduped_df = labelled_df.groupBy("text").agg(
        avg("toxic").cast("float").alias("toxic")
    )
    buckets = compute_text_columns(
        lambda texts: [_extract_packed_features(texts)], "buckets binary"
    )["buckets"]
    with Scratch(docs_df.sparkSession) as scratch, TemporaryFile() as file:
        training_df = scratch.store(
            deduped_df.select(xxhash64("text").alias("key"), "toxic", buckets)
        )
        examples = _Examples(training_df.toLocalIterator(), file)
        machine = fit_factorization_machine(
            examples, examples.labels, len(examples.buckets), rank, penalty, seed
        )
    is_nonzero = (machine.weights != 0) | machine.factors.any(axis=1)
    machine = FactorizationMachine(
        machine.bias, machine.weights[is_nonzero], machine.factors[is_nonzero]
    )
    return ToxicityModel(examples.buckets[is_nonzero], machine)


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, otherwise 0).

    Scores depend only on the text, so other columns may be null and duplicate rows score the same.
    Null and empty texts are scored as having no known terms. Empty input returns no rows.
    """
    scored_df = docs_df.withColumns(
        compute_text_columns(lambda texts: [model.scores(texts)], "score double")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    score = compute_text_columns(lambda texts: [model.scores(texts)], "score double")[
        "score"
    ]
    return docs_df.filter(score < threshold)


class _Examples(Sequence):
    """File-backed training examples built from (key, label, packed buckets) rows, sorted by key.

    Each example's features are indices into `buckets`, the distinct buckets across all rows.
    """

    def __init__(self, rows: Iterable[tuple], file: BinaryIO):
        self._file = file
        self._index = []
        seen = np.zeros(_BUCKETS, bool)
        for key, label, packed in rows:
            self._index.append((key, label, file.tell(), len(packed)))
            seen[np.frombuffer(packed, "<i4")] = True
            file.write(packed)
        bucket_to_index = (np.cumsum(seen) - 1).astype("<i4")
        for buckets, (*_, offset, _) in zip(self, self._index):
            file.seek(offset)
            file.write(bucket_to_index[buckets].tobytes())
        self._index.sort()
        self.buckets = np.flatnonzero(seen)
        self.labels = np.array([label for _, label, *_ in self._index], np.float32)

    def __len__(self) -> int:
        return len(self._index)

    def __getitem__(self, number: int) -> np.ndarray:
        offset, size = self._index[number][2:]
        self._file.seek(offset)
        return np.frombuffer(self._file.read(size), "<i4")


def _extract_features(texts: Sequence[bytes]) -> SparseRows:
    def normalize_text(text: bytes) -> bytes:
        if text.isascii():
            return text.lower()
        return _UNICODE_PUNCTUATION.sub(
            b" ", text.decode(errors="replace").lower().encode()
        )

    texts = [normalize_text(text) for text in texts]
    hashes, rows = merge_tokens(
        [
            tokenize(texts, TERM_BYTE_CLASSES),
            *token_stems(texts, TERM_BYTE_CLASSES, STEM_BYTES),
        ]
    )
    flat_indices = np.sort(
        rows << _BUCKET_BITS | (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
    )
    flat_indices = flat_indices[mark_group_starts(flat_indices)]
    sizes = np.bincount(flat_indices >> _BUCKET_BITS, minlength=len(texts))
    return SparseRows(sizes, flat_indices & (_BUCKETS - 1))


def _extract_packed_features(texts: Sequence[bytes]) -> list[bytes]:
    sizes, buckets = _extract_features(texts)
    return [
        row.tobytes() for row in np.split(buckets.astype("<i4"), np.cumsum(sizes)[:-1])
    ]
