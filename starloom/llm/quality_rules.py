"""Quality rules based on heuristic text metrics and an n-gram likelihood ratio threshold."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.llm.ngram_ratio import NgramRatio
from starloom.llm.texts import WHITE_SPACE, Tokens, compute_text_columns, tokenize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Removing these from UTF-8 text leaves one byte per non-whitespace code point.
_SPACE_AND_CONTINUATION_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))

_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. `min_log_ratio` is in nats per n-gram."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.2


def apply_quality_rules(
    docs: DataFrame,
    model: NgramRatio,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each row in a single pass, without a shuffle.

    - `n_words`, `word_chars`: counts of words (split on ASCII whitespace) and their code points.
    - `n_symbols`: number of characters that are in `SYMBOLS`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a trigram that is repeated within the text.
    - `log_ratio`: mean of ln(target / raw probability) over the text's n-grams.
    - `base_failed`: the text has too few words or too high a share of repeated words.
    - `kept`: `base_failed` is false and `log_ratio` meets the threshold.

    Results depend only on the text, so ids may be null and duplicate rows get the same result.
    Null or empty texts score 0 on every metric and fail. Empty input produces no rows.
    """

    def compute_metrics(texts: Sequence[bytes]) -> list:
        words = tokenize(texts)
        log_ratios, ngram_counts = model.log_likelihood_ratios(texts)
        return [
            np.bincount(words.rows, minlength=len(texts)),
            [
                len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES))
                for text in texts
            ],
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            [_count_duplicate_lines(text) for text in texts],
            np.bincount(words.rows[_in_repeated_window(words)], minlength=len(texts)),
            log_ratios / np.maximum(ngram_counts, 1),
        ]

    base_failed = (col("n_words") < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * col("n_words")
    )
    passes_rules = ~base_failed & (col("log_ratio") >= thresholds.min_log_ratio)
    docs_with_metrics = docs.withColumns(
        compute_text_columns(compute_metrics, _MEASURES)
    )
    return docs_with_metrics.withColumns(
        {"base_failed": base_failed, "kept": passes_rules}
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: Tokens) -> np.ndarray:
    windows = words.ngrams(REPEAT_WINDOW)
    starts = np.flatnonzero(
        words.rows[: 1 - REPEAT_WINDOW] == words.rows[REPEAT_WINDOW - 1 :]
    )
    keys = windows.hashes + windows.rows.view(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.rows), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated
