"""Bitset columns: strings of 0 and 1 for display, packed bigint arrays for comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 63  # Leaves the sign bit of a bigint clear.


def to_bit_string(flags: Column) -> Column:
    """Encode a boolean array as a bit string, treating null elements as 0."""
    return F.array_join(
        F.transform(flags, lambda flag: F.when(flag, "1").otherwise("0")), ""
    )


def count_set_bits(bit_string: Column) -> Column:
    return F.length(F.replace(bit_string, F.lit("0")))


def pack_bits(bit_string: Column) -> Column:
    """Pack a bit string of any length into an array of bigints."""
    words = F.regexp_extract_all(bit_string, F.lit(f".{{1,{WORD_BITS}}}"), 0)
    return F.transform(words, lambda word: F.conv(word, 2, 10).cast("bigint"))


def shared_bits(left: Column | str, right: Column | str) -> Column:
    """Count the bits in the intersection of two packed bitsets."""
    return _popcount(F.zip_with(left, right, lambda a, b: a.bitwiseAND(b)))


def count_union_bits(left: Column | str, right: Column | str) -> Column:
    """Count the bits in the union of two packed bitsets."""
    return _popcount(F.zip_with(left, right, lambda a, b: a.bitwiseOR(b)))


def jaccard_distance(n_intersection: Column, n_union: Column) -> Column:
    """Compute Jaccard distance with one division, so exact equality with a threshold also holds for doubles."""
    return (n_union - n_intersection) / n_union


def _popcount(words: Column) -> Column:
    return F.aggregate(words, F.lit(0), lambda acc, word: acc + F.bit_count(word))
