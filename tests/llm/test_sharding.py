"""Test shard assignment against a reference implementation that splits buckets recursively."""

import random
from collections import Counter, defaultdict

from starloom.llm.__main__ import main
from starloom.llm.sharding import hash_address, assign_shards, write_shards
from tests.llm import corpus
from tests.support import assert_same_rows, data_folder, collect_rows, run_sql


def split_until_fit(records, max_bytes, prefix=""):
    """Yield (ID, shard) for each (ID, address bits, byte size) record, splitting oversized buckets."""
    if len(records) == 1 or sum(size for *_, size in records) <= max_bytes:
        yield from ((id, f"s{prefix}") for id, *_ in records)
        return
    for child_prefix in (f"{prefix}0", f"{prefix}1"):
        yield from split_until_fit(
            [r for r in records if r[1].startswith(child_prefix)],
            max_bytes,
            child_prefix,
        )


def test_only_oversized_buckets_split_and_new_rows_preserve_shard_prefixes(
    spark, cramped_spark
):
    rng = random.Random(7)
    rows = corpus.make_rows_with_ids(
        "é" * rng.choice((0, 5, 20, 20, 300, 500, 700)) for _ in range(300)
    )
    assignments = []
    for session, input_rows in ((spark, rows[:200]), (cramped_spark, rows)):
        docs = corpus.table(session, input_rows)
        hashed_rows = collect_rows(docs.select("doc_id", hash_address(), "text"))
        records = [
            (id, f"{bits:063b}", len(text.encode())) for id, bits, text in hashed_rows
        ]
        assignments.append(
            dict(collect_rows(assign_shards(docs, 1000).select("doc_id", "shard")))
        )
        assert assignments[-1] == dict(split_until_fit(records, 1000))
    assert all(
        assignments[1][id].startswith(shard) for id, shard in assignments[0].items()
    )


def test_writes_edge_case_rows_once_within_shard_size_limit(spark, tmp_path):
    rows = corpus.make_edge_case_rows() + [(9, "the same row " * 50, None)] * 40
    rows += [(None, f"{n} without an id " * 50, None) for n in range(30)]
    docs = corpus.table(spark, rows)
    stored = write_shards(docs, str(tmp_path / "shards"), 8000).read(spark).collect()
    assert Counter((row.doc_id, row.text, row.source) for row in stored) == Counter(
        rows
    )
    assert {row["a.b"] for row in stored} == {row.slot for row in stored} == {"extra"}
    sizes_by_shard = defaultdict(list)
    for row in stored:
        sizes_by_shard[row.shard].append(len((row.text or "").encode()))
    assert all(
        sum(sizes) <= 8000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert {f"shard={name}" for name in sizes_by_shard} == {
        p.name for p in tmp_path.glob("shards/shard=*")
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(corpus.table(spark, []), str(tmp_path / "shards"))
        .read(spark)
        .count()
        == 0
    )


def test_job_lists_every_document_with_its_shard(spark, tmp_path):
    folder = data_folder("sf0.001")
    main(["document_shards", "--data", folder, "--out", str(tmp_path)], spark)
    expected = run_sql(
        "SELECT doc_id, 's', 0, strlen(text) FROM documents", folder
    ).fetchall()
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), expected)
    assert spark.read.parquet(str(tmp_path / "shards" / "shard=s")).count() == len(
        expected
    )
