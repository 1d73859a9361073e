"""Bloom filter joins: prefilter a large table by key using bounded-size broadcast bitmaps."""

from collections.abc import Iterator, Sequence
from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITMAP_WORDS = 1 << 20
_MAX_BITMAPS = 4
_MAX_FALSE_POSITIVE_RATE = 0.03


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], num_bitmaps: int = 1
) -> DataFrame:
    """Return the rows of ``df`` whose keys may be in ``keys_df``, without shuffling ``df``.

    The keys in ``keys_df`` are hashed into broadcast bitmaps of at most 8 MiB each. Each bitmap has
    a false positive rate of about 1.5% per million keys. There are no false negatives.
    """
    for bitmap, is_set in _build_bitmaps(keys_df, keys, num_bitmaps):
        df = df.join(bitmap, is_set, "left_semi")
    return df


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], num_bitmaps: int = 1
) -> DataFrame:
    """Return exactly the rows that `bloom_semi_join` filters out, without shuffling ``df``."""
    flagged_df = df.withColumn("_absent", F.lit(False))
    is_absent = (F.col("_absent") | F.col("_bits").isNull()).alias("_absent")
    for bitmap, is_set in _build_bitmaps(keys_df, keys, num_bitmaps):
        flagged_df = flagged_df.join(bitmap, is_set, "left").select(
            *df.columns, is_absent
        )
    return flagged_df.filter("_absent").drop("_absent")


def get_bitmap_count(key_count: int) -> int:
    """Return the number of bitmaps needed for a false positive rate of at most 3%.

    The count is capped, so the rate exceeds this target above 35 million keys.
    """
    fill_ratio = 1 - exp(-key_count / (64 * _BITMAP_WORDS))
    return next(
        (
            n
            for n in range(1, _MAX_BITMAPS)
            if fill_ratio**n <= _MAX_FALSE_POSITIVE_RATE
        ),
        _MAX_BITMAPS,
    )


def bitmask_agg(bit_index: Column) -> Column:
    """Aggregate bit positions (0 to 63) into a bitmask of type long."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))


def _build_bitmaps(
    keys_df: DataFrame, keys: Sequence[str], num_bitmaps: int
) -> Iterator[tuple[DataFrame, Column]]:
    """Yield independently hashed broadcast bitmaps of the keys, each with its join condition."""
    key_hash = F.xxhash64(*keys)
    for _ in range(num_bitmaps):
        word = F.shiftright(key_hash, 6).bitwiseAND(_BITMAP_WORDS - 1)
        bit_index = key_hash.bitwiseAND(63).cast("int")
        bitmap = keys_df.groupBy(word.alias("_word")).agg(
            bitmask_agg(bit_index).alias("_bits")
        )
        yield F.broadcast(bitmap), (word == F.col("_word")) & (
            F.getbit("_bits", bit_index) == 1
        )
        key_hash = F.xxhash64(key_hash)
