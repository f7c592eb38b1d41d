"""Prefilter a large table with a Bloom filter to avoid shuffling rows that cannot match a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 65,536 blocks of 16 words take 8 MB. At 7 million keys, the false positive rate is about 4%.
_BLOCK_BITS, _WORD_BITS = 16, 4


class KeyBloomFilter:
    """A Bloom filter over the keys of `batch_df`, small enough to broadcast at any key count.

    It has no false negatives, but its false positive rate grows with the number of keys, so it
    must be followed by an exact join. Probed tables must have the same key column names and types.
    """

    def __init__(self, batch_df: DataFrame, on: str | Sequence[str]):
        key_hash = F.xxhash64(*([on] if isinstance(on, str) else on))
        block, word, bits = _place(F.col("hash"))
        first_mask, second_mask = (
            F.call_function("shiftleft", F.lit(1).cast("long"), bit) for bit in bits
        )
        words = [
            F.bit_or(
                F.when(word == index, first_mask.bitwiseOR(second_mask)).otherwise(0)
            )
            for index in range(1 << _WORD_BITS)
        ]
        # Shuffle the hashes, which are smaller than the sparse blocks each task would otherwise emit.
        hashes_df = batch_df.select(key_hash.alias("hash")).repartition(block)
        blocks = hashes_df.groupBy(block.alias("_filter_block"))
        self._blocks = F.broadcast(blocks.agg(F.array(*words).alias("_filter_words")))

        block, word, bits = _place(key_hash)
        self._passes = [
            block == F.col("_filter_block"),
            *(F.getbit(F.get("_filter_words", word), bit) == 1 for bit in bits),
        ]

    def possible(self, table: DataFrame) -> DataFrame:
        """Return all rows whose key is in the batch, plus any false positives."""
        return table.join(self._blocks, self._passes, "left_semi")

    def ruled_out(self, table: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter: the exact complement of `possible`."""
        return table.join(self._blocks, self._passes, "left_anti")

    def marked(self, table: DataFrame, flag_col: str) -> DataFrame:
        """Return all rows in one scan, with `flag_col` true for those that pass the filter."""
        joined_df = table.join(self._blocks, self._passes, "left")
        return joined_df.select(
            *table.columns, F.isnotnull("_filter_block").alias(flag_col)
        )


def _place(key_hash: Column) -> tuple[Column, Column, list[Column]]:
    """Return a key's block index, word index within the block, and two bit offsets in the word."""

    def extract_bits(offset: int, width: int) -> Column:
        return F.shiftright(key_hash, offset).bitwiseAND((1 << width) - 1).cast("int")

    return (
        extract_bits(32, _BLOCK_BITS),
        extract_bits(12, _WORD_BITS),
        [extract_bits(0, 6), extract_bits(6, 6)],
    )
