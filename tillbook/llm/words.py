"""Utilities for tokenizing text, hashing words and locating word boundaries."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillbook.llm.arrays import to_object_array, is_run_start, argsort_hashes

# Default word separators, which operators may override.
WHITESPACE = b"\t\n\v\f\r "

_SHORT_WORD_BYTES = 15
_WORDS_PER_BATCH = 2**14
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The shifts and multipliers of the SplitMix64 finalizer.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words in text order: each word's source `row` and `code` in `vocabulary`.

    The vocabulary is sorted by the first row of `hashes`, interpreted as signed integers.
    """

    row: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array
    hashes: np.ndarray


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the whitespace-delimited words and their row indices. Null text yields no words."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten()
    row_indices = pc.list_parent_indices(tokens)
    is_word = pc.greater(pc.binary_length(words), 0)
    if is_word.false_count:
        words = words.filter(is_word)
        row_indices = row_indices.filter(is_word)
    return words, row_indices.to_numpy()


def encode_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words and dictionary-encode them."""
    words, row_indices = split_on_whitespace(texts)
    hashes = hash_words(words)
    order = argsort_hashes(hashes[0].view(np.int64))
    is_first = is_run_start(hashes[0][order])
    codes = np.empty(len(words), np.int64)
    unique_indices = order[is_first]
    codes[order] = np.cumsum(is_first) - 1
    return EncodedWords(
        row_indices,
        codes,
        words.take(unique_indices),
        hashes.take(unique_indices, axis=1),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 128-bit hash of each word as a (2, n) array of uint64 halves.

    Nearly all words fit into 128 bits along with their length. These use vectorized, invertible
    bit mixing, which is much faster than a hash call per word. Longer words are hashed with XXH3.
    """
    words = words.cast(pa.large_binary())
    hashes = np.empty((2, len(words)), np.uint64)
    _, offset_buffer, byte_buffer = words.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        words.offset : words.offset + len(words) + 1
    ]
    lengths = np.diff(offsets)
    padded = bytes(byte_buffer or b"") + bytes(16)
    uint64_at_offset = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    for batch_start in range(0, len(words), _WORDS_PER_BATCH):
        batch = slice(batch_start, min(batch_start + _WORDS_PER_BATCH, len(words)))
        start, length = offsets[batch], lengths[batch]
        low = uint64_at_offset[start] & _LOW_BYTE_MASKS.take(length, mode="clip")
        high = uint64_at_offset[start + 8] & _LOW_BYTE_MASKS.take(
            length - 8, mode="clip"
        )
        high |= length.view(np.uint64) << 56
        hashes[0, batch] = _mix(low ^ _mix(high))
        hashes[1, batch] = _mix(high ^ hashes[0, batch])
    long_indices = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
    digests = b"".join(
        map(xxhash.xxh3_128_digest, to_object_array(words.take(long_indices)))
    )
    hashes[:, long_indices] = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    return hashes


def _mix(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIXING_STEPS:
        values = (values ^ values >> shift) * np.uint64(multiplier)
    return values


def word_bounds(
    text: bytes, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    is_boundary = np.diff(
        is_word_byte[np.frombuffer(text, np.uint8)], prepend=False, append=False
    )
    offsets = np.flatnonzero(is_boundary)
    return offsets[::2], offsets[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open spans and merge adjacent or overlapping ones. Requires at least one span."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]
