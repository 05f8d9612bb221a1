"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages preserve their input columns except the last, which returns token chunks. See each
operator for its handling of nulls, empty text and duplicate rows. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starloom.llm import jobs
from starloom.llm.mixing import SourceStreams
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.packing import balance_steps, pack
from starloom.llm.repeats import remove_repeats
from starloom.llm.toxicity import drop_toxic
from starloom.sources.stored import write_table
from starloom.sources.tables import read_table
from starloom.workspace import resolve_output_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    return drop_toxic(docs, jobs.train_toxicity_model(docs, sf_dir))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and drop duplicate rows."""
    return drop_near_duplicates(docs)


def cut_later_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each duplicated passage and drop documents left empty."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights of the standard mix."""
    streams = SourceStreams(docs)
    return streams.documents(jobs.plan_standard_mix(streams))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack them into sequences and balanced steps."""
    return balance_steps(pack(docs, jobs.resolve_tokenizer_path()))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", keep_one_of_each_class),
    ("suffix_dedup", cut_later_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to `<out_dir>/<stage>`."""
    output_dir = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}").read(
            spark
        )
    return docs
