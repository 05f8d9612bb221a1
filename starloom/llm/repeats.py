"""Exact substring deduplication using longest previous factors in a partitioned suffix array.

Suffixes are partitioned by an anchor, a substring determined by their leading bytes, so all copies
of a passage land in the same bucket. Consecutive suffixes that share an anchor are shuffled
together as one text segment.

1. Count anchors. A suffix with a unique anchor has no match, so its bytes are not shuffled.
2. Deduplicate identical segments before and after the shuffle, keeping the first occurrence.
3. Repartition oversized buckets by longer anchors, and finally by whole passages.
4. Sort the suffixes in each bucket and emit the unmatched ones. All others are repeats.

Hashes are used only for partitioning; every match is verified against the actual bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    when,
)

from starloom.llm.arrays import mark_group_starts
from starloom.llm.documents import KEY, key_columns, unnest_row, nest_row
from starloom.llm.scratch import Scratch
from starloom.llm.suffix_arrays import SuffixArray, find_anchored_runs
from starloom.llm.texts import iter_text_blocks
from starloom.operators.joins import LookupTable

MIN_BYTES = 200
BUCKET_SUFFIXES = 65_536

_PIECE_BYTES = 64 * 1024
_MIN_BYTES_UPPER_BOUND = 4096
_RANGE_SCHEMA = "doc long, version long, start int, end int"
_SEGMENT_SCHEMA = (
    "doc long, version long, start int, anchor long, content binary, copies long"
)


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Add `spans`, the maximal UTF-8 byte ranges [`start`, `end`) covered by repeats.

    A repeat is a substring of `min_bytes` bytes that also starts earlier in the corpus, either in
    a document with a smaller id or in the same document (overlaps included). If `keep_first` is
    false, the first occurrence also counts as a repeat. `bucket_suffixes` bounds per-task memory
    and does not affect the result.

    Null ids sort last. Null, empty or short texts have no spans, and empty input produces no rows.
    Rows with the same id and text get the same spans: all or none count as the first occurrence.
    """
    if not 0 < min_bytes <= _MIN_BYTES_UPPER_BOUND:
        raise ValueError(
            f"min_bytes must be between 1 and {_MIN_BYTES_UPPER_BOUND}, not {min_bytes}"
        )
    texts = docs.select(*key_columns(), "text").filter(
        octet_length("text") >= min_bytes
    )
    with Scratch(docs.sparkSession) as scratch:
        candidates = scratch.store(
            _runs_with_repeated_anchor(texts, min_bytes, scratch)
        )
        segments = _extract_segments(texts.join(candidates, KEY), min_bytes)
        bucketed_segments = _assign_bounded_buckets(
            segments, min_bytes, bucket_suffixes, scratch
        )
        unmatched = _find_unmatched_suffixes(bucketed_segments, min_bytes, keep_first)
        span_lookup = LookupTable(
            _merge_repeat_spans(candidates, unmatched, min_bytes), KEY
        )
    docs_with_spans = span_lookup.join(nest_row(docs, *key_columns()), skewed=False)
    return unnest_row(
        docs_with_spans.withColumn("spans", coalesce("spans", array())), "spans"
    )


def remaining_bytes(
    text: Column | str, spans: Column | str, whole_chars: bool = False
) -> Column:
    """Return the bytes of `text` outside `spans`. `whole_chars` keeps partly covered characters."""

    def remove_spans(content: bytes, ranges: list[dict]) -> bytes:
        def align_to_char_boundary(offset: int, step: int) -> int:
            while (
                whole_chars
                and 0 < offset < len(content)
                and content[offset] & 0xC0 == 0x80
            ):
                offset += step
            return offset

        parts, cursor = [], 0
        for span in ranges:
            start = align_to_char_boundary(span["start"], 1)
            parts.append(content[cursor:start])
            cursor = max(start, align_to_char_boundary(span["end"], -1))
        return b"".join([*parts, content[cursor:]])

    @arrow_udf("binary")
    def remove_spans_udf(column: pa.Array, ranges: pa.Array) -> pa.Array:
        parts = [
            pa.array(map(remove_spans, texts, ranges[rows].to_pylist()), pa.binary())
            for rows, texts in iter_text_blocks(column)
        ]
        return pa.concat_arrays(parts)

    # Only send texts that have spans to the Python UDF.
    has_spans = size(spans) > 0
    content = coalesce(text, lit("")).cast("binary")
    return when(has_spans, remove_spans_udf(when(has_spans, content), spans)).otherwise(
        content
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, keep_first: bool = True
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, dropping rows that become empty.

    Characters are never split. Rows without repeats, including null and empty texts, are unchanged.
    """
    docs_with_spans = find_repeats(
        nest_row(docs, "doc_id", "text"), min_bytes, keep_first
    )
    remaining_text = remaining_bytes("text", "spans", whole_chars=True).cast("string")
    is_fully_repeated = exists(
        "spans", lambda span: span["end"] - span["start"] == octet_length("text")
    )
    text = when(col("text").isNotNull(), remaining_text)
    return unnest_row(
        docs_with_spans.filter(~is_fully_repeated).select(
            col("row").withField("text", text).alias("row")
        )
    )


def _anchor_sizes(min_bytes: int) -> list[int]:
    """Return anchor lengths in bytes, shortest first.

    Short anchors produce fewer, longer segments; long anchors split a common phrase by context.
    """
    return [max(min_bytes * 8 // 25, 1), min_bytes - min_bytes // 12, min_bytes]


def _runs_with_repeated_anchor(
    texts: DataFrame, min_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return each document's `runs` of suffixes whose anchor occurs more than once."""
    anchor_bytes = _anchor_sizes(min_bytes)[0]

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, pieces in iter_text_blocks(batch["piece"], _PIECE_BYTES):
                runs = find_anchored_runs(pieces, min_bytes, anchor_bytes)
                doc, version, offset = batch.select([*KEY, "offset"])[rows].take(
                    runs.piece
                )
                bounds = [
                    (offset.to_numpy() + bound).astype(np.int32) for bound in runs[1:3]
                ]
                columns = [doc, version, *bounds, runs.anchor, runs.occurrences]
                yield pa.record_batch(columns, [*KEY, *runs._fields[1:]])

    # Pieces overlap so that the first `min_bytes` of every suffix fit in exactly one piece.
    offsets_sql = (
        f"explode(sequence(0, length(content) - {min_bytes}, {_PIECE_BYTES})) AS offset"
    )
    piece_sql = f"substr(content, offset + 1, {_PIECE_BYTES + min_bytes - 1}) AS piece"
    pieces = texts.selectExpr(*KEY, "binary(text) AS content").selectExpr(
        "*", offsets_sql
    )
    pieces = pieces.selectExpr(*KEY, "offset", piece_sql)
    runs = scratch.store(
        pieces.mapInArrow(
            extract_runs, f"{_RANGE_SCHEMA}, anchor long, occurrences long"
        )
    )
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences")
    )
    repeated_anchors = scratch.store(
        anchor_counts.filter("occurrences > 1").select("anchor")
    )
    candidates = runs.join(repeated_anchors, "anchor", "left_semi").groupBy(*KEY)
    return candidates.agg(
        expr("sort_array(collect_set(struct(start, end, anchor))) AS runs")
    )


def _extract_segments(candidates: DataFrame, min_bytes: int) -> DataFrame:
    """Explode `runs` into one row per run, with the bytes of `text` that its suffixes cover."""

    def explode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_blocks(batch["text"]):
                run_lists = batch["runs"][rows]
                row_indices = np.repeat(
                    np.arange(len(texts)), run_lists.value_lengths()
                )
                start, end, anchor = (
                    field.to_numpy() for field in run_lists.flatten().flatten()
                )
                doc, version = batch.select(KEY)[rows].take(row_indices)
                content = _slice_texts(texts, row_indices, start, end + min_bytes - 1)
                yield _segment_batch(
                    doc, version, start, anchor, content, np.ones_like(anchor)
                )

    return candidates.mapInArrow(explode_runs, _SEGMENT_SCHEMA)


def _split_segments(
    segments: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    def split_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, pieces in iter_text_blocks(batch["content"], _PIECE_BYTES):
                runs = find_anchored_runs(pieces, min_bytes, anchor_bytes)
                parent_segments = batch.select([*KEY, "start", "copies"])[rows]
                doc, version, start, copies = parent_segments.take(runs.piece)
                content = _slice_texts(
                    pieces, runs.piece, runs.start, runs.end + min_bytes - 1
                )
                start = (start.to_numpy() + runs.start).astype(np.int32)
                yield _segment_batch(doc, version, start, runs.anchor, content, copies)

    return segments.mapInArrow(split_by_anchor, _SEGMENT_SCHEMA)


def _slice_texts(texts: list[bytes], *ranges: np.ndarray) -> pa.Array:
    slices = zip(*(column.tolist() for column in ranges))
    return pa.array([texts[row][start:end] for row, start, end in slices], pa.binary())


def _segment_batch(*columns) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), [*KEY, "start", "anchor", "content", "copies"]
    )


def _assign_bounded_buckets(
    segments: DataFrame, min_bytes: int, max_suffixes: int, scratch: Scratch
) -> DataFrame:
    """Deduplicate segments and assign each to the same `bucket` as its matches.

    Each anchor has at most `max_suffixes` suffixes, and the other anchors in its bucket add about
    a quarter of that limit.
    """
    suffix_count_sql = f"coalesce(sum(length(content) - {min_bytes - 1}), 0)"
    bounded_dfs, total_suffixes = [], 0
    for next_anchor_bytes in [*_anchor_sizes(min_bytes)[1:], None]:
        merged = segments.groupBy("anchor", "content").agg(
            F.min(struct(*KEY, "start")).alias("first"), F.sum("copies").alias("copies")
        )
        distinct_segments, metrics = scratch.store_with(
            merged.select("first.*", "anchor", "content", "copies"),
            suffixes=suffix_count_sql,
        )
        total_suffixes = total_suffixes or metrics["suffixes"]
        suffix_counts = distinct_segments.groupBy("anchor").agg(
            expr(f"{suffix_count_sql} AS suffixes")
        )
        skewed_anchors = next_anchor_bytes and LookupTable(
            suffix_counts.filter(f"suffixes > {max_suffixes}"), ["anchor"]
        )
        if not skewed_anchors or not skewed_anchors.size:
            bounded_dfs.append(distinct_segments)
            break
        bounded_dfs.append(skewed_anchors.join(distinct_segments, "left_anti"))
        segments = _split_segments(
            skewed_anchors.join(distinct_segments, "left_semi"),
            min_bytes,
            next_anchor_bytes,
        )
    bucket = pmod("anchor", lit(4 * total_suffixes // max_suffixes + 1))
    return reduce(DataFrame.unionByName, bounded_dfs).withColumn("bucket", bucket)


def _find_unmatched_suffixes(
    bucketed_segments: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Return suffix ranges with no earlier match, or no match at all if `keep_first` is false."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([(name, "ascending") for name in (*KEY, "start")])
        suffixes = SuffixArray(bucket["content"].to_pylist(), min_bytes)
        has_match = suffixes.longest_previous_factors() >= min_bytes
        if not keep_first:
            has_match |= suffixes.longest_next_factors() >= min_bytes
            has_match |= (bucket["copies"].to_numpy() > 1)[suffixes.segment]
        run_starts = np.flatnonzero(mark_group_starts(suffixes.segment, has_match))
        run_lengths = np.diff(run_starts, append=len(has_match))[~has_match[run_starts]]
        run_starts = run_starts[~has_match[run_starts]]
        doc, version, start = bucket.select([*KEY, "start"]).take(
            suffixes.segment[run_starts]
        )
        start = start.to_numpy() + suffixes.offset[run_starts]
        bounds = [bound.astype(np.int32) for bound in (start, start + run_lengths)]
        return pa.table([doc, version, *bounds], [*KEY, "start", "end"])

    return (
        bucketed_segments.drop("anchor")
        .groupBy("bucket")
        .applyInArrow(search_bucket, _RANGE_SCHEMA)
    )


def _merge_repeat_spans(
    candidates: DataFrame, unmatched: DataFrame, min_bytes: int
) -> DataFrame:
    """Subtract unmatched ranges from the candidate runs and merge the rest into byte spans."""
    unmatched_by_doc = unmatched.groupBy(*KEY).agg(
        collect_list(struct("start", "end")).alias("holes")
    )
    matched_ranges_sql = f"""
        filter(
            zip_with(
                sort_array(concat(runs.start, coalesce(holes.end, array()))),
                sort_array(concat(runs.end, coalesce(holes.start, array()))),
                (first, stop) -> named_struct('start', first, 'end', stop + {min_bytes - 1})),
            cover -> cover.end - cover.start >= {min_bytes}) AS covers"""
    merged_spans_sql = """
        zip_with(
            filter(covers, (cover, i) -> coalesce(get(covers, i - 1).end < cover.start, true)),
            filter(covers, (cover, i) -> coalesce(cover.end < get(covers, i + 1).start, true)),
            (first, last) -> named_struct('start', first.start, 'end', last.end)) AS spans"""
    return (
        candidates.join(unmatched_by_doc, KEY, "left")
        .selectExpr(*KEY, matched_ranges_sql)
        .selectExpr(*KEY, merged_spans_sql)
    )
