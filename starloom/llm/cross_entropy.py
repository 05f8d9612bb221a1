"""Language-model scoring by cross-entropy difference (Moore and Lewis, "Intelligent Selection of
Language Model Training Data", 2010).

The target and background models are bigram models with the same tokenization, smoothing and
vocabulary: every token that occurs at least twice in the corpus, plus an unknown token. Both
discount each bigram count by one and assign that mass to a Witten-Bell unigram model:

    P(w | u) = (max(c(u, w) - 1, 0) + freed(u) * P(w)) / c(u)

A document therefore gains nothing from singleton bigrams. The background model does memorize
duplicated texts, which then score as unlike the target; deduplicate first to avoid this.

The log probability decomposes into a term for `w`, one for `u`, and a bigram term that is 0 unless
the bigram repeats. Because every token is predicted once and used as a context once, a text's log
probability is a sum of table lookups over its n-grams.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor, lit, log2, pmod

from starloom.llm.arrays import GOLDEN_RATIO
from starloom.llm.documents import seeded_hash
from starloom.llm.packs import pack_records, shard_count, unpack_column
from starloom.llm.scratch import Scratch
from starloom.llm.texts import (
    TERM_AND_PUNCTUATION_BYTE_CLASSES,
    Tokens,
    iter_text_blocks,
    tokenize,
)

MAX_BROADCAST_NGRAMS = 1 << 20

_MODELS = ("target", "background")
_SHARD_TEXT_BYTES = 6 * 1024 * 1024
_SCORING_BLOCK_BYTES = 2 * 1024 * 1024

_RECORD_DTYPES = {
    "context": np.uint64,
    "word": np.uint64,
    "target": np.uint32,
    "background": np.uint32,
}
_SUMS = "key long, doc_id long, tokens long, target double, background double"
_SUM_NAMES = [field.split()[0] for field in _SUMS.split(",")]

# Terminates every text and serves as the context of its first token.
_BOUNDARY_TOKEN_HASH = GOLDEN_RATIO


@dataclass(frozen=True)
class ModelPair:
    """The target and background models, materialized as one table that grows with the corpus.

    `terms` holds each `ngram` hash, its `occurrences`, and its contributions to the `target` and
    `background` log probabilities. These are relative to the `unknown` token's log probabilities,
    the baseline for every token. `shards` is the shard count at which each shard fits in one task.
    """

    terms: DataFrame
    unknown: tuple[float, float]
    shards: int


def fit_model_pair(docs: DataFrame, is_target_col: str) -> ModelPair:
    """Fit the background model on all rows and the target model where `is_target_col` is true.

    Nothing is sampled or capped. A model with no training text is uniform over the vocabulary.
    """
    spark = docs.sparkSession
    num_shards = shard_count(docs, _SHARD_TEXT_BYTES)
    is_total = "context = 0 AND word = 0"
    is_unigram = "context = 0 AND word <> 0"
    metrics = {"vocabulary": f"count_if({is_unigram}) + 1"}
    for model in _MODELS:
        metrics[f"{model}_tokens"] = f"coalesce(sum(if({is_total}, {model}, 0)), 0)"
        metrics[f"{model}_known"] = f"coalesce(sum(if({is_unigram}, {model}, 0)), 0)"
        metrics[f"{model}_types"] = f"count_if({is_unigram} AND {model} > 0) + 1"

    def unigram_probability(model: str, count: Column | int) -> Column | float:
        num_types = stats[f"{model}_types"]
        return (count + num_types / stats["vocabulary"]) / (
            stats[f"{model}_tokens"] + num_types
        )

    with Scratch(spark) as scratch:
        counts, stats = scratch.store_with(
            _count_repeated_ngrams(docs, is_target_col, num_shards), **metrics
        )
        unknown_log_probs = {
            model: log(
                unigram_probability(
                    model, stats[f"{model}_tokens"] - stats[f"{model}_known"]
                )
            )
            for model in _MODELS
        }
        bigrams = counts.where("context <> 0")
        discounted_counts = bigrams.groupBy(col("context").alias("word")).agg(
            *(expr(f"sum(greatest({m} - 1, 0)) AS {m}_held") for m in _MODELS)
        )
        unigrams = counts.where(is_unigram).join(discounted_counts, "word", "left")
        unigrams = scratch.store(
            unigrams.select(
                "word",
                *_MODELS,
                *(unigram_probability(m, col(m)).alias(f"{m}_share") for m in _MODELS),
                *(
                    expr(f"greatest({m} - nvl({m}_held, 0), 1) AS {m}_freed")
                    for m in _MODELS
                ),
            )
        )
        terms = Scratch(spark).store(
            _word_terms(unigrams, unknown_log_probs).union(
                _bigram_terms(bigrams, unigrams)
            )
        )
    return ModelPair(terms, tuple(unknown_log_probs.values()), num_shards)


def score_cross_entropy(
    docs: DataFrame, models: ModelPair, max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `target_loss`, `background_loss` and `score` for each row.

    Losses are in nats per token. The score is the target loss minus the background loss, so lower
    means closer to the target. The most frequent n-grams, up to `max_broadcast_ngrams`, are
    broadcast for map-side lookup. The rest include no hot keys and are shuffled to their shard of
    the model table.

    The end of a text counts as a token, so a null or empty text has one token. Ids may be null,
    duplicate rows get the same score, and empty input returns no rows.
    """
    num_shards = max(shard_count(docs, _SHARD_TEXT_BYTES), models.shards)
    terms = models.terms.select(
        pmod("ngram", lit(num_shards)).alias("home"), "ngram", *_MODELS
    )
    lookups = _common_terms_and_rare_ngrams(
        docs, models, max_broadcast_ngrams, num_shards
    ).groupBy("shard")

    def add_rare_terms(packs: pa.Table, shard_terms: pa.Table) -> pa.Table:
        return _rare_term_sums(packs, shard_terms, num_shards)

    schema = f"shard long, keys binary, target binary, background binary, sums struct<{_SUMS}>"
    partial_sums = lookups.cogroup(terms.groupBy("home")).applyInArrow(
        add_rare_terms, schema
    )
    totals = partial_sums.groupBy("shard").applyInArrow(_document_sums, _SUMS)
    loss_exprs = (f"-{model} / tokens AS {model}_loss" for model in _MODELS)
    score_expr = "(background - target) / tokens AS score"
    return totals.selectExpr("doc_id", "tokens AS n_tokens", *loss_exprs, score_expr)


def _tokenize(texts: Sequence[bytes]) -> Tokens:
    """Lowercase A-Z, split into terms and punctuation runs, and add a boundary after each text."""
    hashes, token_rows = tokenize(
        [text.lower() for text in texts], TERM_AND_PUNCTUATION_BYTE_CLASSES
    )
    row_indices = np.arange(len(texts))
    ends = np.searchsorted(token_rows, row_indices, "right")
    return Tokens(
        np.insert(hashes, ends, _BOUNDARY_TOKEN_HASH),
        np.insert(token_rows, ends, row_indices),
    )


def _ngram_hashes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each (context, word) pair. A context of 0 yields the unigram hash."""
    return ((contexts << 1 | contexts >> 63) ^ words).view(np.int64)


def _sum_bigram_counts(
    contexts: np.ndarray, words: np.ndarray, *counts: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct (context, word) pairs with their summed counts."""
    codes, unique_hashes = pd.factorize(_ngram_hashes(contexts, words))
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    sums = (np.bincount(codes, column).astype(np.uint64) for column in counts)
    return [contexts[unique_indices], words[unique_indices], *sums]


def _count_repeated_ngrams(
    docs: DataFrame, is_target_col: str, num_shards: int
) -> DataFrame:
    """Return both models' counts for each repeated (`context`, `word`) pair; 0 is a wildcard."""

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_blocks(batch["text"], _SHARD_TEXT_BYTES):
                words, token_rows = _tokenize(texts)
                in_target = batch["in_target"][rows].to_numpy()[token_rows]
                wildcard = np.zeros_like(words)
                ngram_levels = (
                    (np.roll(words, 1), words),
                    (wildcard, words),
                    (wildcard, wildcard),
                )
                for contexts, predicted in ngram_levels:
                    records = _sum_bigram_counts(
                        contexts, predicted, in_target, np.ones_like(in_target)
                    )
                    shard_ids = _ngram_hashes(*records[:2]) % num_shards
                    # Sort by context within each shard so that packs compress well.
                    order = np.argsort(
                        shard_ids.view(np.uint64) << 32 | records[0] >> 32
                    )
                    columns = (
                        c[order].astype(dtype)
                        for c, dtype in zip(records, _RECORD_DTYPES.values())
                    )
                    yield pack_records(
                        shard_ids[order], **dict(zip(_RECORD_DTYPES, columns))
                    )

    def count_shard(packs: pa.Table) -> pa.Table:
        records = _sum_bigram_counts(
            *(
                unpack_column(packs[name], dtype)
                for name, dtype in _RECORD_DTYPES.items()
            )
        )
        _, words, _, occurrences = records
        keep_indices = np.flatnonzero((occurrences > 1) | (words == 0))
        return pa.table(
            [column[keep_indices].view(np.int64) for column in records],
            list(_RECORD_DTYPES),
        )

    in_target = coalesce(col(is_target_col).cast("boolean"), lit(False)).cast("byte")
    return (
        docs.select("text", in_target.alias("in_target"))
        .mapInArrow(
            count_blocks,
            "shard long" + "".join(f", {name} binary" for name in _RECORD_DTYPES),
        )
        .groupBy("shard")
        .applyInArrow(count_shard, ", ".join(f"{name} long" for name in _RECORD_DTYPES))
    )


def _word_terms(unigrams: DataFrame, unknown_log_probs: dict[str, float]) -> DataFrame:
    term_exprs = [
        f"float(ln({m}_share * {m}_freed / greatest({m}, 1)) - ({unknown_log_probs[m]}D)) AS {m}"
        for m in _MODELS
    ]
    return unigrams.selectExpr(
        "word AS ngram", "background AS occurrences", *term_exprs
    )


def _bigram_terms(bigrams: DataFrame, unigrams: DataFrame) -> DataFrame:
    unigram_probs = unigrams.select("word", *(f"{m}_share" for m in _MODELS))
    contexts = unigrams.selectExpr("word AS context", *(f"{m}_freed" for m in _MODELS))
    term_exprs = [
        f"float(log1p(greatest({m} - 1, 0) / {m}_freed / {m}_share)) AS {m}"
        for m in _MODELS
    ]
    ngram_expr = (
        "(shiftleft(context, 1) | shiftrightunsigned(context, 63)) ^ word AS ngram"
    )
    joined = bigrams.join(contexts, "context").join(unigram_probs, "word")
    return joined.selectExpr(ngram_expr, "background AS occurrences", *term_exprs)


def _common_terms_and_rare_ngrams(
    docs: DataFrame, models: ModelPair, max_broadcast_ngrams: int, num_shards: int
) -> DataFrame:
    """Return packs of the non-broadcast `ngrams` with their document `keys`, plus one row per
    document, sharded by its key, with the `sums` of its remaining terms."""
    broadcast_terms = docs.sparkSession.sparkContext.broadcast(
        _collect_top_ngrams(models.terms, max_broadcast_ngrams)
    )
    unknown_log_probs = models.unknown

    def look_up_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, *columns = broadcast_terms.value
        for batch in batches:
            for rows, texts in iter_text_blocks(batch["text"], _SCORING_BLOCK_BYTES):
                words, token_rows = _tokenize(texts)
                bigrams = _ngram_hashes(np.roll(words, 1), words)
                ngrams = np.concatenate([words.view(np.int64), bigrams])
                lengths, token_rows = np.bincount(token_rows), np.tile(token_rows, 2)
                keys, term_indices = batch["key"][rows].to_numpy(), index.get_indexer(
                    ngrams
                )
                sums = [
                    np.bincount(token_rows, terms[term_indices]) + lengths * baseline
                    for terms, baseline in zip(columns, unknown_log_probs)
                ]
                doc_sums = pa.record_batch(
                    [keys, batch["doc_id"][rows], lengths, *sums], _SUM_NAMES
                )
                doc_sums = doc_sums.to_struct_array()
                null_packs = [pa.nulls(len(keys), pa.binary())] * 2

                rare_indices = np.flatnonzero(term_indices < 0)
                sort_keys = np.sort(
                    (ngrams[rare_indices] % num_shards) << 32 | rare_indices
                )
                rare_indices = sort_keys & 0xFFFFFFFF
                packs = pack_records(
                    sort_keys >> 32,
                    keys=keys[token_rows[rare_indices]],
                    ngrams=ngrams[rare_indices],
                )
                packs = packs.append_column("sums", pa.nulls(len(packs), doc_sums.type))
                yield packs
                yield pa.record_batch(
                    [keys % num_shards, *null_packs, doc_sums], schema=packs.schema
                )

    keyed_docs = docs.select(
        seeded_hash(0).alias("key"), col("doc_id").cast("long"), "text"
    )
    schema = f"shard long, keys binary, ngrams binary, sums struct<{_SUMS}>"
    return keyed_docs.mapInArrow(look_up_ngrams, schema)


def _rare_term_sums(lookups: pa.Table, terms: pa.Table, num_shards: int) -> pa.Table:
    """Sum this shard's terms per document, pack them by document shard, and pass `sums` through."""
    term_indices = pd.Index(terms["ngram"].to_numpy()).get_indexer(
        unpack_column(lookups["ngrams"], int)
    )
    matched = np.flatnonzero(term_indices >= 0)
    codes, keys = pd.factorize(unpack_column(lookups["keys"], int)[matched])
    order = np.argsort(keys % num_shards)
    sums = {
        model: np.bincount(
            codes, terms[model].to_numpy()[term_indices[matched]]
        ).astype(np.float32)[order]
        for model in _MODELS
    }
    packs = pa.table(pack_records(keys[order] % num_shards, keys=keys[order], **sums))
    doc_sums = lookups.select(["shard", "sums"]).drop_null()
    return pa.concat_tables([packs, doc_sums], promote_options="default")


def _document_sums(parts: pa.Table) -> pa.Table:
    """Add packed partial sums to their documents. Duplicate rows split their key's sums evenly."""
    doc_sums = pa.Table.from_struct_array(parts["sums"].drop_null().combine_chunks())
    codes, keys = pd.factorize(doc_sums["key"].to_numpy())
    key_indices = pd.Index(keys).get_indexer(unpack_column(parts["keys"], int))
    for model in _MODELS:
        rare_sums = np.bincount(
            key_indices, unpack_column(parts[model], np.float32), len(keys)
        )
        total = doc_sums[model].to_numpy() + (rare_sums / np.bincount(codes))[codes]
        doc_sums = doc_sums.drop_columns(model).append_column(model, pa.array(total))
    return doc_sums


def _collect_top_ngrams(
    terms: DataFrame, limit: int
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Collect up to `limit` top n-grams and both models' terms, with a trailing 0 for misses."""
    bucketed = terms.withColumn("grade", floor(4 * log2("occurrences")))
    for bucket, num_ngrams in sorted(
        bucketed.groupBy("grade").count().collect(), reverse=True
    ):
        limit -= num_ngrams
        if limit < 0:
            bucketed = bucketed.where(col("grade") > bucket)
            break
    table = bucketed.select("ngram", *_MODELS).toArrow()
    columns = (np.append(table[model].to_numpy(), np.float32(0)) for model in _MODELS)
    return pd.Index(table["ngram"].to_numpy()), *columns
