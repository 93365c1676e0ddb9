"""A blocked Bloom filter stored as a DataFrame, so it is built and probed in parallel at any size.

Each key hashes to one block of four 64-bit words and sets two bits in each word. At 16 keys per
block (two bytes per key), the false positive rate is about 0.15%.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 16
WORDS = ("word_0", "word_1", "word_2", "word_3")

# Each of a key's eight bit positions comes from six bits of its hash.
_BITS = [
    f"shiftleft(1L, int(shiftright(_bits, {6 * index}) & 63))" for index in range(8)
]
_MASKS = {
    word: f"({_BITS[2 * n]} | {_BITS[2 * n + 1]})" for n, word in enumerate(WORDS)
}


def get_block_count(key_count: int) -> int:
    """Return the number of blocks needed for `key_count` keys."""
    return key_count // KEYS_PER_BLOCK + 1


def locate(rows: DataFrame, keys: Sequence[str], num_blocks: int) -> DataFrame:
    """Add the `block` index of each row's key and the hash that determines its bit positions."""
    key_hash = F.xxhash64(*keys)
    return rows.withColumns(
        {"block": F.pmod(key_hash, num_blocks), "_bits": F.xxhash64(key_hash)}
    )


def build(rows: DataFrame, keys: Sequence[str], num_blocks: int) -> DataFrame:
    """Build a Bloom filter over the keys, with one row of words per non-empty `block`."""
    words = [F.expr(f"bit_or({mask}) AS {word}") for word, mask in _MASKS.items()]
    return locate(rows, keys, num_blocks).groupBy("block").agg(*words)


def might_contain() -> Column:
    """Test membership of a `locate` row joined to its block. False means definitely absent."""
    return F.expr(
        " AND ".join(f"(~{word} & {mask}) <=> 0" for word, mask in _MASKS.items())
    )
