"""Texts inside a task: Arrow batches cut into bounded blocks, and their tokens as 64-bit hashes."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO,
    sizes_to_offsets,
    mark_group_starts,
    sliding_uint64,
    ragged_indices,
    mix64,
)

BLOCK_BYTES = 512 * 1024
WHITE_SPACE = b" \t\n\v\f\r"

# Tokenizations, as a class for every byte. A token is a longest run of one class other than 0.
WORD_BYTE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
TERM_BYTE_CLASSES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
TERM_AND_PUNCTUATION_BYTE_CLASSES = bytes(
    word + term for word, term in zip(WORD_BYTE_CLASSES, TERM_BYTE_CLASSES)
)


class Tokens(NamedTuple):
    """The tokens of a block of texts, in order: the hash of each, and the number of its text."""

    hashes: np.ndarray
    rows: np.ndarray

    def ngrams(self, order: int) -> "Tokens":
        """Every window of `order` consecutive tokens within one text, as a token."""
        count = max(len(self.rows) - order + 1, 0)
        hashes = self.hashes[:count]
        for shift in range(1, order):
            hashes = hashes * GOLDEN_RATIO + self.hashes[shift : shift + count]
        inside = self.rows[:count] == self.rows[order - 1 :]
        return Tokens(mix64(hashes[inside]), self.rows[:count][inside])


def iter_text_blocks(
    column: pa.Array, size: int = BLOCK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Cut a column of texts into blocks of about `size` bytes: their rows and UTF-8 bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = sizes_to_offsets(pc.binary_length(column).to_numpy() + 1)[:-1]
    firsts = np.flatnonzero(mark_group_starts(offsets // size)).tolist()
    for first, end in zip(firsts, [*firsts[1:], len(column)]):
        yield slice(first, end), column[first:end].to_pylist()


def count_tokens(
    texts: Sequence[bytes], classes: bytes = WORD_BYTE_CLASSES
) -> np.ndarray:
    """The number of tokens in each text."""
    return _find_token_spans(texts, classes)[-1]


def tokenize(texts: Sequence[bytes], classes: bytes = WORD_BYTE_CLASSES) -> Tokens:
    """Hash all bytes of every token, eight at a time."""
    content, starts, lengths, counts = _find_token_spans(texts, classes)
    limbs = sliding_uint64(content)
    hashes = limbs[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO

    longer = np.flatnonzero(lengths > 8)
    owners, places = ragged_indices((lengths[longer] - 1) // 8)
    owners, offsets = longer[owners], 8 * places + 8
    rest = (
        limbs[starts[owners] + offsets]
        & BYTE_MASKS[np.minimum(lengths[owners] - offsets, 8)]
    )
    np.add.at(hashes, owners, mix64(rest + offsets.view(np.uint64) * GOLDEN_RATIO))
    return Tokens(mix64(hashes), np.repeat(np.arange(len(texts)), counts))


def token_stems(
    texts: Sequence[bytes], classes: bytes, sizes: Sequence[int]
) -> Iterator[Tokens]:
    """For each size up to eight, the first so many bytes of the tokens that are that long."""
    content, starts, lengths, counts = _find_token_spans(texts, classes)
    heads = sliding_uint64(content)[starts]
    rows = np.repeat(np.arange(len(texts)), counts)
    for size in sizes:
        reach = np.flatnonzero(lengths >= size)
        yield Tokens(mix64(heads[reach] & BYTE_MASKS[size]), rows[reach])


def merge_tokens(parts: Sequence[Tokens]) -> Tokens:
    """Several kinds of tokens of the same texts as one bag."""
    return Tokens(*map(np.concatenate, zip(*parts)))


def compute_text_columns(
    measure: Callable[[list[bytes]], Sequence], schema: str
) -> dict[str, Column]:
    """The columns of `schema`, which `measure` computes together from each block of `text`."""
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    @arrow_udf(struct)
    def measure_texts(column: pa.Array) -> pa.Array:
        parts = [
            pa.record_batch([*measure(texts)], schema=fields)
            for _, texts in iter_text_blocks(column)
        ]
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    measured = measure_texts("text")
    return {name: measured[name].alias(name) for name in struct.names}


def _find_token_spans(texts: Sequence[bytes], classes: bytes) -> tuple:
    """The texts as one buffer, the start and length of each token, and the tokens per text."""
    content = b"\n".join([b"", *texts, b""])
    kinds = np.frombuffer(content.translate(classes), np.uint8)
    edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    opening = np.flatnonzero(kinds[edges] != 0)
    starts = edges[opening]
    counts = np.diff(
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts]))
    )
    return content, starts, edges[opening + 1] - starts, counts
