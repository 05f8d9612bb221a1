"""Corpus jobs over a folder with the Parquet tables `documents` and `labels`."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, crc32, expr, lit, sha2

from starloom.llm.cross_entropy import fit_model_pair, score_cross_entropy
from starloom.llm.importance import resample
from starloom.llm.mixing import MixPlan, SourceStreams, plan_mix
from starloom.llm.near_duplicates import find_near_duplicates
from starloom.llm.ngram_ratio import NgramRatio, fit_ngram_ratio
from starloom.llm.packing import balance_steps, pack
from starloom.llm.quality_rules import apply_quality_rules
from starloom.llm.repeats import find_repeats, remaining_bytes
from starloom.llm.sharding import write_shards
from starloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from starloom.operators.joins import LookupTable
from starloom.sources.tables import read_table
from starloom.workspace import resolve_output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"

# The standard mix assigns these weights round-robin to the sources in code point order.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
MIX_SHARDS = 64


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus toward its trusted documents, keeping the fraction labelled as good."""
    docs = read_table(spark, data_dir, "documents")
    good_fraction = read_table(spark, data_dir, "labels").agg(avg("quality")).first()[0]
    return resample(
        docs,
        _fit_trusted_ngram_ratio(docs, data_dir),
        1.0 if good_fraction is None else good_fraction,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that pass the rules and resemble trusted text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = apply_quality_rules(docs, _fit_trusted_ngram_ratio(docs, data_dir))
    return scored.selectExpr("* EXCEPT (text, log_ratio)", "log_ratio")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every occurrence of any duplicated passage."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeats(docs, keep_first=False).select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        expr("bigint(size(spans)) AS n_spans"),
        sha2(remaining_bytes("text", "spans"), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag the 25% held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster and flag the first in each cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by cross-entropy difference between trusted-text and corpus models."""
    docs = read_table(spark, data_dir, "documents")
    return score_cross_entropy(
        docs, fit_model_pair(_with_trusted_flag(docs, data_dir), "trusted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    streams = SourceStreams(read_table(spark, data_dir, "documents"), keep_text=False)
    shares = streams.shares(plan_standard_mix(streams))
    return shares.select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """List the segments of all packed training sequences, with checksums in place of token ids."""
    segments = pack(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    placement_cols = "doc_tokens", "sequence_id", "offset", "tier"
    return balance_steps(
        segments.select("doc_id", "start", "length", checksum, *placement_cols)
    )


def document_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as size-bounded shards and list the documents in each."""
    docs = read_table(spark, data_dir, "documents")
    shards = write_shards(docs, f"{resolve_output_folder(spark, out_dir)}/shards")
    return shards.read(spark).select("doc_id", "shard", "local_depth", "n_bytes")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled rows of `docs` that are not held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def plan_standard_mix(streams: SourceStreams) -> MixPlan:
    """Build the standard mix plan for the given sources."""
    weights = dict(zip(streams.sizes, cycle(MIX_WEIGHTS)))
    return plan_mix(streams.sizes, weights, MIX_BUDGET, MIX_EPOCHS, MIX_SHARDS)


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the standard tokenizer in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _with_trusted_flag(docs: DataFrame, data_dir: str) -> DataFrame:
    """Return `doc_id`, `text` and a `trusted` flag that is true for documents labelled as good."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    trusted_ids = (
        labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    )
    trusted_lookup = LookupTable(
        trusted_ids.withColumn("trusted", lit(True)), ["doc_id"]
    )
    return trusted_lookup.join(docs.select("doc_id", "text"), skewed=False)


def _fit_trusted_ngram_ratio(docs: DataFrame, data_dir: str) -> NgramRatio:
    return fit_ngram_ratio(_with_trusted_flag(docs, data_dir).filter("trusted"), docs)
