"""A Bloom filter that prunes the large side of a shuffle join before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    get,
    lit,
    pmod,
    shiftright,
    when,
)

from seqsieve.functions.numbers import single_bit_mask
from seqsieve.operators.joins import ROW_OVERHEAD_BYTES, WORD_BYTES, fits_broadcast
from seqsieve.runtime import checkpoint

# With three bits set per key, these load factors per 64-bit word give false positive rates of
# about 1/100, 1/25 and 1/6. The lowest load factor that fits the broadcast budget is used.
KEYS_PER_WORD = (4, 8, 16)
BIT_INDEX_SHIFTS = (40, 46, 52)
WORD_SELECTOR = 36
WORDS_PER_BLOCK = 16
BLOCK_BYTES = ROW_OVERHEAD_BYTES + (4 + WORDS_PER_BLOCK) * WORD_BYTES


class KeyFilter:
    """A blocked Bloom filter over the key ``hashes`` of a join side too large to broadcast.

    The filter is stored as a table of blocks of words and uses at most three bytes per key. If
    even that exceeds the broadcast budget, no rows are filtered out.
    """

    def __init__(self, rows: DataFrame, hashes: Column, key_count: int):
        block_counts = (
            key_count // (load_factor * WORDS_PER_BLOCK) + 1
            for load_factor in KEYS_PER_WORD
        )
        within_budget = (
            n
            for n in block_counts
            if fits_broadcast(rows.sparkSession, n * BLOCK_BYTES)
        )
        self._block_count = next(within_budget, 0)
        self._blocks = self._filled(rows, hashes) if self._block_count else None

    def thin(self, rows: DataFrame, hashes: Column) -> DataFrame:
        """Keep the ``rows`` whose hash may be in the filter. There are no false negatives."""
        if self._blocks is None:
            return rows
        rows = rows.withColumn("_hash", hashes)
        hashes = col("_hash")
        all_bits_set = (
            _bits(hashes).bitwiseAND(bitwise_not(get("_bits", _word(hashes)))) == 0
        )
        block_matches = self._block(hashes) == col("_block")
        # Use an inner join: Catalyst would push a semi-join below the ``hashes`` projection and
        # evaluate the hash five times.
        return rows.join(self._blocks, block_matches & all_bits_set).drop(
            "_hash", "_block", "_bits"
        )

    def _filled(self, rows: DataFrame, hashes: Column) -> DataFrame:
        rows = rows.select(hashes.alias("_hash"))
        hashes = col("_hash")
        words = (
            bit_or(when(col("_word") == word_index, col("_own")).otherwise(0))
            for word_index in range(WORDS_PER_BLOCK)
        )
        blocks = (
            rows.withColumn("_block", self._block(hashes))
            .repartition("_block")
            .withColumns({"_word": _word(hashes), "_own": _bits(hashes)})
            .groupBy("_block")
            .agg(array(*words).alias("_bits"))
        )
        return broadcast(checkpoint(blocks))

    def _block(self, hashes: Column) -> Column:
        return pmod(hashes, lit(self._block_count))


def _word(hashes: Column) -> Column:
    return shiftright(hashes, WORD_SELECTOR).bitwiseAND(WORDS_PER_BLOCK - 1).cast("int")


def _bits(hashes: Column) -> Column:
    first, second, third = (
        single_bit_mask(shiftright(hashes, shift)) for shift in BIT_INDEX_SHIFTS
    )
    return first.bitwiseOR(second).bitwiseOR(third)
