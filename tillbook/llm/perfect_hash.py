"""A minimal perfect hash table, built with the hash-and-displace algorithm.

Follows Belazzougui et al., "Hash, Displace, and Compress" (2009). A first hash assigns keys to
buckets. In descending order of size, each bucket gets a seed for a second hash that maps all its
keys to free slots. The table has one slot per key, and a lookup reads exactly one slot.
"""

from collections.abc import Mapping
from itertools import count
from typing import NamedTuple

from xxhash import xxh3_64_intdigest as hash_bytes


class PerfectHash(NamedTuple):
    """One displacement (a seed or a slot's bitwise complement) per bucket and one entry per slot."""

    displacements: list[int]
    keys: list[bytes]
    values: list[int]

    def get(self, key: bytes) -> int | None:
        """Return the value for `key`, or None if it is not in the table."""
        displacements, keys, values = self
        displacement = displacements[hash_bytes(key) % len(keys)]
        slot = (
            ~displacement
            if displacement < 0
            else hash_bytes(key, displacement) % len(keys)
        )
        return values[slot] if keys[slot] == key else None


def build_perfect_hash(entries: Mapping[bytes, int]) -> PerfectHash:
    """Build a minimal perfect hash table from a non-empty mapping."""
    size = len(entries)
    buckets = {}
    for key in entries:
        buckets.setdefault(hash_bytes(key) % size, []).append(key)
    displacements = [0] * size
    keys = [b""] * size
    free_slots = set(range(size))
    for bucket_id, bucket_keys in sorted(
        buckets.items(), key=lambda item: -len(item[1])
    ):
        if len(bucket_keys) == 1:
            slots = [free_slots.pop()]
            displacements[bucket_id] = ~slots[0]
        else:
            for seed in count(1):
                slots = [hash_bytes(key, seed) % size for key in bucket_keys]
                if len(free_slots.intersection(slots)) == len(bucket_keys):
                    break
            free_slots.difference_update(slots)
            displacements[bucket_id] = seed
        for slot, key in zip(slots, bucket_keys):
            keys[slot] = key
    return PerfectHash(displacements, keys, [entries[key] for key in keys])
