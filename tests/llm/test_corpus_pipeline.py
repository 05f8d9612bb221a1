"""End-to-end tests of the five-stage corpus pipeline. The toxic term is synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from starloom.llm.scratch import Scratch
from starloom.operators.columns import literal_table
from starloom.sources import filesystem
from tests.llm import corpus
from tests.test_resilience import losing_shuffle_output


def write_input(spark, folder, rows, labels):
    docs_df = corpus.table(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels = literal_table(spark, labels, "doc_id bigint, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return docs_df


def test_each_stage_processes_previous_output_despite_shuffle_file_loss(
    spark, tmp_path
):
    rng = random.Random(6)
    clean_rows = corpus.make_edge_case_rows(3000)
    toxic_rows = [
        (1000 + i, f"{corpus.generate_text(rng, 30)} blorg", "web") for i in range(40)
    ]
    labels = [
        (doc_id, int(row in toxic_rows))
        for row in clean_rows + toxic_rows
        for doc_id in row[:1]
    ]
    docs_df = write_input(spark, tmp_path, clean_rows + toxic_rows, labels)
    with losing_shuffle_output(spark, every_seconds=2):
        pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_dfs = [spark.read.parquet(f"{tmp_path}/out/{name}") for name in stage_names]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    non_toxic, doc_deduped, span_deduped, mixed = (df.collect() for df in stage_dfs)
    assert Counter(row[:3] for row in non_toxic) == Counter(clean_rows)

    assert set(doc_deduped) < set(non_toxic)
    assert (
        max(
            Counter(
                row.text for row in doc_deduped if corpus.words_of(row.text)
            ).values()
        )
        == 1
    )

    def count_duplicate_windows(rows):
        texts = [row.text.encode() for row in rows if row.text]
        windows = Counter(
            text[i : i + 208] for text in texts for i in range(len(text) - 207)
        )
        return windows.total() - len(windows)

    assert (
        count_duplicate_windows(span_deduped)
        == 0
        < count_duplicate_windows(doc_deduped)
    )
    assert all(
        row.n_chars == len(row.text) for row in span_deduped if row.text is not None
    )

    assert set(mixed) <= set(span_deduped) and max(Counter(mixed).values()) == 2
    assert Counter(p.doc_id for p in pieces if p.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_input(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_scratch_deletes_only_its_own_tables_on_exit(spark):
    retained_df = Scratch(spark).store(spark.range(3))
    with Scratch(spark) as scratch:
        temp_files = scratch.store(spark.range(3)).inputFiles()
    assert temp_files and not any(filesystem.exists(spark, path) for path in temp_files)
    assert retained_df.count() == 3
