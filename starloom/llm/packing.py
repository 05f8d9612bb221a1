"""Hierarchical sequence packing into multiple context sizes, with balanced training steps
(Yao et al., "Hierarchical Balance Packing", 2025).

Documents are hash-partitioned into pools of bounded size. This makes the sequences independent of
input order and partitioning, and avoids task skew by source or document length.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    when,
)

from starloom.functions.sql_text import identifier
from starloom.llm.documents import seeded_hash
from starloom.llm.scratch import Scratch
from starloom.llm.texts import iter_text_blocks
from starloom.llm.token_ids import ID_BYTES, Encoder
from starloom.operators.numbering import add_row_numbers

TIERS = (512, 1024, 2048)
EOS_TOKEN_ID = 1
POOL_BYTES = 1024 * 1024
STEP_TOKENS = 65_536

# Per-row overhead, so that empty texts also count towards the pool size.
_ROW_BYTES = 64
_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
)
_PIECE_SCHEMA = "".join(f"{name} long, " for name in _NUMERIC_COLUMNS) + "ids binary"


class Piece(NamedTuple):
    """A slice of `length` tokens from `document`, beginning at `start`. Sorts by length."""

    length: int
    document: int
    start: int


def fill_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Pack one pool, yielding each sequence's tier and pieces. Only the last may be underfilled.

    Each document is split into full windows of the largest tier plus a remainder. The longest
    pending remainder starts a window of the smallest tier that fits it. The remaining capacity is
    filled greedily with the longest pieces that fit, including those from smaller tiers. When none
    fits, the shortest piece is split to complete the window.
    """
    max_tier, pending = tiers[-1], []
    for doc_index, length in enumerate(lengths):
        remainder = length % max_tier
        for start in range(0, length - remainder, max_tier):
            yield max_tier, [Piece(max_tier, doc_index, start)]
        if remainder:
            pending.append(Piece(remainder, doc_index, length - remainder))
    pending.sort()
    while pending:
        tier = capacity = tiers[bisect_left(tiers, pending[-1].length)]
        window = []
        while capacity and pending:
            piece = pending.pop(max(bisect_right(pending, (capacity, inf)) - 1, 0))
            if piece.length > capacity:
                insort(
                    pending,
                    Piece(
                        piece.length - capacity, piece.document, piece.start + capacity
                    ),
                )
                piece = piece._replace(length=capacity)
            window.append(piece)
            capacity -= piece.length
        yield tier, window


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    tiers: Sequence[int] = TIERS,
    eos_token_id: int = EOS_TOKEN_ID,
    pool_bytes: int = POOL_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append `eos_token_id` to each and pack them. Return one row per piece.

    A piece covers `length` of the `doc_tokens` tokens of `doc_id`, beginning at `start`. It is
    placed at `offset` in `sequence_id`, whose context size is `tier`. `ids` holds its token ids as
    little-endian uint32.

    Null or empty texts encode to just the EOS token. Every row is packed, including duplicates and
    rows with a null id. Empty input produces no rows.
    """
    tiers = sorted(tiers)
    if not tiers or tiers[0] < 1:
        raise ValueError(f"Tiers must be positive context sizes, not {tiers}")
    encoder = Encoder(docs.sparkSession, tokenizer_path)
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

    def pack_pool(
        doc_ids: list, texts: list[bytes], first_sequence_id: int
    ) -> pa.RecordBatch:
        encoded = [ids + eos_bytes for ids in encoder.encode(texts)]
        lengths = [len(ids) // ID_BYTES for ids in encoded]
        rows, piece_token_ids = [], []
        for sequence_id, (tier, pieces) in enumerate(
            fill_windows(lengths, tiers), first_sequence_id
        ):
            offset = 0
            for length, doc_index, start in pieces:
                rows.append(
                    (
                        doc_ids[doc_index],
                        start,
                        length,
                        lengths[doc_index],
                        sequence_id,
                        offset,
                        tier,
                    )
                )
                piece_token_ids.append(
                    encoded[doc_index][start * ID_BYTES : (start + length) * ID_BYTES]
                )
                offset += length
        numeric_arrays = [pa.array(column, pa.int64()) for column in zip(*rows)]
        return pa.record_batch(
            [*numeric_arrays, pa.array(piece_token_ids)], [*_NUMERIC_COLUMNS, "ids"]
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for pool, doc_ids, texts in _iter_pools(batches, 4 * pool_bytes):
            packed = pack_pool(doc_ids, texts, max(next_sequence_id, pool << 32))
            next_sequence_id = packed["sequence_id"][-1].as_py() + 1
            yield packed

    total_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)
    num_pools = (docs.agg(total_bytes).first()[0] or 0) // pool_bytes + 1
    return (
        docs.select(
            col("doc_id").cast("long"), "text", seeded_hash(seed).alias("place")
        )
        .withColumn("pool", pmod("place", lit(num_pools)))
        .repartition("pool")
        .sortWithinPartitions("pool", "place")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def balance_steps(pieces: DataFrame, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Group the sequences from `pack` into training steps, numbering both consecutively from 0.

    Each `step` holds `step_tokens` worth of sequences from one tier. Sequences are sorted by
    attention cost (the sum of squared piece lengths) to balance load across devices within a step.
    Ties are broken by sequence id. Other columns of `pieces` are preserved.
    """
    pieces = Scratch(pieces.sparkSession).store(pieces.drop("step"))
    costs = pieces.groupBy("sequence_id", "tier").agg(
        expr("sum(length * length) AS cost")
    )
    ranked = add_row_numbers(costs, ["tier", "cost", "sequence_id"], "rank", after=-1)

    step = lit(None).cast("long")
    sequence_offset = 0
    step_offset = 0
    for tier, count in sorted(ranked.groupBy("tier").count().collect()):
        sequences_per_step = max(step_tokens // tier, 1)
        tier_step = expr(
            f"{step_offset} + (rank - {sequence_offset}) div {sequences_per_step}"
        )
        step = when(col("tier") == tier, tier_step).otherwise(step)
        sequence_offset = sequence_offset + count
        step_offset = step_offset + -(-count // sequences_per_step)

    schedule = ranked.select(
        "sequence_id", struct("rank", step.alias("number")).alias("step")
    )
    scheduled_pieces = pieces.join(schedule, "sequence_id").select(
        *map(identifier, pieces.columns), "step"
    )
    return scheduled_pieces.withColumns(
        {"sequence_id": col("step.rank"), "step": col("step.number")}
    )


def _iter_pools(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, list, list]]:
    """Group sorted rows by `pool`, splitting pools that duplicate rows push past `max_bytes`."""
    current_pool = None
    doc_ids = []
    texts = []
    buffered_bytes = 0
    for batch in batches:
        for rows, block in iter_text_blocks(batch["text"]):
            id_columns = (batch[name][rows].to_pylist() for name in ("pool", "doc_id"))
            for pool, doc_id, text in zip(*id_columns, block):
                if texts and (pool != current_pool or buffered_bytes >= max_bytes):
                    yield current_pool, doc_ids, texts
                    doc_ids, texts, buffered_bytes = [], [], 0
                current_pool = pool
                buffered_bytes = buffered_bytes + len(text) + _ROW_BYTES
                doc_ids.append(doc_id)
                texts.append(text)
    if texts:
        yield current_pool, doc_ids, texts
