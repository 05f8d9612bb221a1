"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Planning allocates a whole number of blocks from each source to each output shard. Sampling then
concatenates a source's documents in seeded order, once per epoch, splits that stream into blocks,
and assigns consecutive blocks to the shards according to their quotas. As a result, no document is
repeated until its source is exhausted, and a source's last block truncates at most one document.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    expr,
    row_number,
    shiftright,
    struct,
)

from starloom.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from starloom.llm.documents import seeded_hash, unnest_row, nest_row
from starloom.llm.scratch import Scratch
from starloom.llm.texts import count_tokens, compute_text_columns
from starloom.operators.columns import literal_table
from starloom.operators.joins import LookupTable, lookup
from starloom.sizing import get_shuffle_partitions

BLOCK_WORDS = 2048

# Reduce the block size until the smallest target spans this many blocks, to bound rounding error.
_MIN_BLOCKS = 200


@dataclass(frozen=True)
class MixPlan:
    """Per-source sizes and targets in words, and `quotas` in blocks per shard."""

    sizes: dict[str | None, int]
    targets: dict[str | None, Fraction]
    quotas: dict[str | None, list[int]]
    block_words: int
    max_epochs: int

    def words_until(self, source: str | None, num_blocks: int) -> int:
        """Return the word offset after `num_blocks` blocks of a source, capped at `max_epochs`."""
        return min(num_blocks * self.block_words, self.max_epochs * self.sizes[source])


def plan_mix(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    budget: float = 1.0,
    max_epochs: int = 2,
    shards: int = 1,
    block_words: int = BLOCK_WORDS,
) -> MixPlan:
    """Apportion `budget` times the total word count across sources and shards by source weight.

    Each target is capped at `max_epochs` times its source's size, and the excess is redistributed.
    Sources without a weight get no allocation. Apportionment is cumulative across shards, so
    rounding errors do not accumulate and any prefix of the shards also follows the target mix.
    """
    if (
        budget < 0
        or min(max_epochs, shards, block_words) < 1
        or min([0, *weights.values()]) < 0
    ):
        raise ValueError(
            "Budget and weights must not be negative, and counts must be positive"
        )
    word_caps = [max_epochs * size for size in sizes.values()]
    total_words = Fraction(budget) * sum(sizes.values())
    targets = allocate_capped_shares(
        total_words, [weights.get(source, 0) for source in sizes], word_caps
    )
    min_target = min(filter(None, targets), default=0)
    block_words = max(1, min(block_words, min_target // _MIN_BLOCKS))

    total_blocks = round(sum(targets) / block_words)
    block_caps = [-(-n // block_words) for n in word_caps]
    cumulative_quotas = [
        apportion_sainte_lague(targets, total_blocks * shard // shards, block_caps)
        for shard in range(shards + 1)
    ]
    quotas = [
        [curr - prev for prev, curr in zip(totals, totals[1:])]
        for totals in zip(*cumulative_quotas)
    ]
    by_source = (dict(zip(sizes, values)) for values in (targets, quotas))
    return MixPlan(dict(sizes), *by_source, block_words, max_epochs)


class SourceStreams:
    """Per-`source` document streams in seeded order, with word counts and offsets for sampling.

    Each source is partitioned into hash ranges (bands) to spread large sources across all tasks.
    Only `sizes`, one total per source in code point order, is collected to the driver. If
    `keep_text` is false, the text is dropped after counting, so it is not shuffled or returned.

    A null source is treated as a separate source and sorts last. Null or empty texts have size 0
    and are never sampled. Duplicate rows and rows with a null id each get their own position in
    the stream. Empty input produces no sources and no rows.
    """

    def __init__(self, docs: DataFrame, seed: int = 0, keep_text: bool = True):
        size = compute_text_columns(lambda texts: [count_tokens(texts)], "size long")[
            "size"
        ]
        band = shiftright("place", 64 - (4 * get_shuffle_partitions(docs)).bit_length())
        df = nest_row(docs, "source", size, seeded_hash(seed).alias("place"))
        if not keep_text:
            df = df.withColumn("row", col("row").dropFields("text"))
        # The struct is never null, which makes the join key null-safe for a null source.
        df = df.withColumn("part", struct("source", band.alias("band")))
        partition_sizes = df.groupBy("part").agg(F.sum("size").alias("words"))
        partition_sizes = Scratch(docs.sparkSession).store(partition_sizes)

        source_totals = (
            partition_sizes.groupBy("part.source").agg(F.sum("words")).collect()
        )
        self.sizes = dict(
            sorted(source_totals, key=lambda row: (row[0] is None, row[0] or ""))
        )

        offsets = partition_sizes.withColumn(
            "base", _exclusive_cumsum("words", "part.source", "part.band")
        )
        self._rows = (
            df.withColumn("within", _exclusive_cumsum("size", "part", "place"))
            .withColumn(
                "number", row_number().over(Window.partitionBy("part").orderBy("place"))
            )
            .join(offsets, "part")
            .selectExpr(
                "row", "source", "part", "number", "size", "base + within AS position"
            )
        )

    def shares(self, plan: MixPlan) -> DataFrame:
        """Return every row with `size`, `source_size`, `target` and `taken` (words sampled)."""
        return unnest_row(self._taken(plan), "size", "source_size", "target", "taken")

    def documents(self, plan: MixPlan) -> DataFrame:
        """Return the mix as whole documents, with one row for each time a document is sampled.

        A document truncated by its source's last block is included if at least half is sampled.
        """
        df = self._taken(plan).withColumn(
            "copies", expr("round(try_divide(taken, size))")
        )
        return unnest_row(
            df.select("row", explode(expr("array_repeat(0, int(copies))")))
        )

    def pieces(self, plan: MixPlan) -> DataFrame:
        """Return the mix as exact word ranges, with `shard`, `epoch`, `first_word`, `n_words`."""
        pieces = self._dealt(plan).filter("n_words > 0")
        return unnest_row(pieces, "shard", "epoch", "first_word", "n_words")

    def _taken(self, plan: MixPlan) -> DataFrame:
        """Return each row once, with the total word count of its pieces as `taken`."""
        # Rows are already partitioned by `part`, so this window does not reshuffle the text.
        doc_window = Window.partitionBy("part", "number")
        return (
            self._dealt(plan)
            .withColumn("piece", row_number().over(doc_window.orderBy("epoch")))
            .withColumn("taken", F.sum("n_words").over(doc_window))
            .filter("piece = 1")
        )

    def _dealt(self, plan: MixPlan) -> DataFrame:
        """Return each row at least once, with its `n_words` (possibly 0) per `shard` and `epoch`.

        This is a binned range join. Both sides are keyed by the roughly shard-sized chunks of the
        stream they overlap (`stretch`). A pair counts only in the chunk where its overlap starts.
        """
        epochs_sql = "sequence(0, int((drawn - position - 1) div source_size))"
        epochs_sql = f"if(size > 0 AND position < drawn, {epochs_sql}, NULL)"
        doc_ranges = (
            self._with_draws(plan)
            .withColumn("epoch", explode_outer(expr(epochs_sql)))
            .withColumn("start", expr("epoch * source_size + position"))
            .withColumn("stretch", _explode_chunks("start", "start + size"))
        )
        shard_ranges = _shard_ranges(doc_ranges.sparkSession, plan)
        shard_ranges = shard_ranges.withColumn(
            "stretch", _explode_chunks("opens", "closes")
        ).drop("stretch_words")
        starts_in_chunk = (
            "closes > start AND (start + first_word) div stretch_words = stretch"
        )
        overlap_words = "greatest(least(closes - start, size) - first_word, 0)"
        return (
            lookup(doc_ranges, shard_ranges, ["source", "stretch"])
            .withColumn("first_word", expr("greatest(opens - start, 0)"))
            .withColumn("n_words", expr(f"if({starts_in_chunk}, {overlap_words}, 0)"))
        )

    def _with_draws(self, plan: MixPlan) -> DataFrame:
        allocations = [
            (
                source,
                size,
                float(plan.targets[source]),
                plan.words_until(source, sum(plan.quotas[source])),
                _chunk_size_words(plan, source),
            )
            for source, size in plan.sizes.items()
        ]
        schema = "source string, source_size long, target double, drawn long, stretch_words long"
        source_lookup = LookupTable(
            literal_table(self._rows.sparkSession, allocations, schema), ["source"]
        )
        return source_lookup.join(self._rows, "inner")


def _exclusive_cumsum(value_col: str, partition_col: str, order_col: str) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _chunk_size_words(plan: MixPlan, source: str | None) -> int:
    return max(1, *plan.quotas[source]) * plan.block_words


def _explode_chunks(start: str, end: str) -> Column:
    chunk_ids_sql = (
        f"sequence({start} div stretch_words, ({end} - 1) div stretch_words)"
    )
    return explode_outer(expr(chunk_ids_sql))


def _shard_ranges(spark: SparkSession, plan: MixPlan) -> DataFrame:
    """Return the word range [`opens`, `closes`) of each source stream assigned to each `shard`."""
    ranges = []
    for source, quotas in plan.quotas.items():
        block_offset, chunk_words = 0, _chunk_size_words(plan, source)
        for shard, num_blocks in enumerate(quotas):
            if num_blocks:
                bounds = (
                    plan.words_until(source, n)
                    for n in (block_offset, block_offset + num_blocks)
                )
                ranges.append((source, shard, *bounds, chunk_words))
            block_offset += num_blocks
    schema = "source string, shard int, opens long, closes long, stretch_words long"
    return literal_table(spark, ranges, schema)
