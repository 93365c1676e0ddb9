"""Compute the per-line signatures used by the similarity join."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    with_memory_release,
    list_array,
    is_run_start,
    argsort_hashes,
    argsort_small_ints,
    positions_in_runs,
    rebatch_by_text_size,
)
from tillbook.llm.frames import DOCUMENT_KEY
from tillbook.llm.line_filters import LINE_KEY, LONG_LINE_TOKENS, WIDE_BITMAP_WORDS
from tillbook.llm.parcels import map_buckets
from tillbook.llm.tiles import Columns
from tillbook.llm.words import split_on_whitespace, hash_words, encode_words
from tillbook.operators.dedup import get_earliest_rows
from tillbook.scratch import checkpoint, checkpoint_with_sum

_BATCHES_PER_COUNT = 4
_TEXT_BYTES_PER_BUCKET = 2**21
_COUNT_FIELDS = {"token": "i8", "count": "i8"}
_FREQUENCY_CLASS_SCHEMA = "digits int, tokens array<bigint>, counts array<bigint>"
_SET_HASH_COLUMNS = ["set_0", "set_1"]
_SIGNATURE_SCHEMA = (
    "doc bigint, variant bigint, line int, size int, prefix array<bigint>, rare int, "
    "set_0 bigint, bitmap_0 bigint, set_1 bigint, bitmap_1 bigint, wide_bitmap binary"
)


class TokenFrequencies(NamedTuple):
    """Sorted hashes of frequent `tokens`, their `counts`, and an upper bound for all `others`."""

    tokens: np.ndarray
    counts: np.ndarray
    others: int

    def of(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's count: exact for frequent tokens, an upper bound otherwise."""
        if not len(self.tokens):
            return np.full(len(tokens), self.others)
        index = np.searchsorted(self.tokens, tokens) % len(self.tokens)
        return np.where(self.tokens[index] == tokens, self.counts[index], self.others)


def distinct_lines(
    texts: DataFrame, threshold: Fraction, ranked_tokens: int, max_rare_count: int
) -> tuple[DataFrame, int]:
    """Deduplicate lines by a 128-bit hash of their token set, keeping the first occurrence.

    Returns the line signatures and their total prefix length. Lines without tokens are excluded.
    A signature holds the line key, the token set `size`, the `prefix` token hashes (rarest first),
    the number of `rare` prefix tokens (at most `max_rare_count` occurrences), and a 128-bit bitmap
    in which each token flips one bit. Long lines also have a wide bitmap.
    """
    broadcast_frequencies = texts.sparkSession.sparkContext.broadcast(
        tuple(count_tokens(texts, ranked_tokens))
    )

    def build_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = TokenFrequencies(*broadcast_frequencies.value)
        return (
            _compute_signatures(batch, frequencies, threshold, max_rare_count)
            for batch in rebatch_by_text_size(batches)
        )

    lines = texts.mapInArrow(with_memory_release(build_signatures), _SIGNATURE_SCHEMA)
    return checkpoint_with_sum(
        get_earliest_rows(lines, _SET_HASH_COLUMNS, LINE_KEY).drop(*_SET_HASH_COLUMNS),
        F.size("prefix"),
    )


def count_tokens(texts: DataFrame, limit: int) -> TokenFrequencies:
    """Count all tokens in the corpus and collect up to `limit` of the most frequent ones."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hashes = (
            hash_words(split_on_whitespace(batch["text"])[0])[0].copy()
            for batch in rebatch_by_text_size(batches)
        )
        for hash_arrays in batched(hashes, _BATCHES_PER_COUNT):
            tokens, counts = np.unique_counts(
                np.concatenate(hash_arrays).view(np.int64)
            )
            yield pa.record_batch({"token": tokens, "count": counts})

    texts = texts.select("text")
    num_buckets = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _TEXT_BYTES_PER_BUCKET
    frequency_classes = checkpoint(
        map_buckets(
            texts,
            compute_partial_counts,
            _COUNT_FIELDS,
            "token",
            num_buckets,
            _aggregate_token_counts,
            _FREQUENCY_CLASS_SCHEMA,
        )
    )
    # Include whole frequency classes, most frequent first, while they fit within the limit.
    cutoff_bit_length, num_tokens = 1, 0
    class_sizes = frequency_classes.groupBy("digits").agg(F.sum(F.size("tokens")))
    for bit_length, class_size in sorted(class_sizes.collect(), reverse=True):
        num_tokens += class_size
        if num_tokens > limit:
            cutoff_bit_length = bit_length
            break
    top_classes = frequency_classes.filter(
        F.col("digits") > cutoff_bit_length
    ).toArrow()
    tokens, counts = (
        pc.list_flatten(top_classes[name]).to_numpy() for name in ("tokens", "counts")
    )
    order = argsort_hashes(tokens)
    return TokenFrequencies(tokens[order], counts[order], 2**cutoff_bit_length - 1)


def _aggregate_token_counts(buckets: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
    """Sum each bucket's partial counts by token, and group totals above 1 by bit length."""
    for bucket in buckets:
        order = argsort_hashes(bucket["token"])
        run_starts = np.flatnonzero(is_run_start(bucket["token"][order]))
        tokens = bucket["token"][order[run_starts]]
        counts = np.add.reduceat(bucket["count"][order], run_starts)
        repeated_indices = argsort_small_ints(counts)[np.count_nonzero(counts == 1) :]
        bit_lengths, class_sizes = np.unique(
            np.frexp(counts[repeated_indices])[1], return_counts=True
        )
        list_columns = [
            list_array(values[repeated_indices], class_sizes)
            for values in (tokens, counts)
        ]
        yield pa.record_batch(
            [bit_lengths, *list_columns], ["digits", "tokens", "counts"]
        )


def _compute_signatures(
    batch: pa.RecordBatch,
    frequencies: TokenFrequencies,
    threshold: Fraction,
    max_rare_count: int,
) -> pa.RecordBatch:
    lines = pc.split_pattern(batch["text"], "\n")
    words = encode_words(lines.flatten())
    hashes = words.hashes
    tokens = words.hashes[0].view(np.int64)
    counts = frequencies.of(tokens)

    # A single sort orders each line's tokens rarest first and makes duplicates adjacent.
    frequency_order = argsort_small_ints(counts)
    rank = np.empty(len(counts), np.int64)
    rank[frequency_order] = np.arange(len(counts))
    packed_keys = np.sort(words.row << 32 | rank[words.code])
    packed_keys = packed_keys[is_run_start(packed_keys)]
    line_ids = packed_keys >> 32
    token_ids = frequency_order[packed_keys & 0xFFFFFFFF]

    line_starts = np.flatnonzero(is_run_start(line_ids))
    sizes = np.diff(line_starts, append=len(line_ids))
    numerator, denominator = threshold.as_integer_ratio()
    prefix_sizes = sizes * (denominator - numerator) // denominator + 1
    prefixes = token_ids[
        np.repeat(line_starts, prefix_sizes) + positions_in_runs(prefix_sizes)
    ]
    prefix_starts = np.cumsum(prefix_sizes) - prefix_sizes

    row_indices = pc.list_parent_indices(lines).to_numpy()[line_ids[line_starts]]
    columns = {name: batch[name].take(row_indices) for name in DOCUMENT_KEY} | {
        "line": (line_ids[line_starts] - lines.offsets.to_numpy()[row_indices]).astype(
            np.int32
        ),
        "size": sizes.astype(np.int32),
        "prefix": list_array(tokens[prefixes], prefix_sizes),
        "rare": np.add.reduceat(
            counts[prefixes] <= max_rare_count, prefix_starts, dtype=np.int32
        ),
    }
    bitmap_half, bit_position = np.divmod(hashes[1] % np.uint64(128), np.uint64(64))
    for half in range(2):
        bit_masks = (bitmap_half == half).astype(np.uint64) << bit_position
        columns[f"set_{half}"] = np.add.reduceat(
            hashes[half][token_ids], line_starts
        ).view(np.int64)
        columns[f"bitmap_{half}"] = np.bitwise_xor.reduceat(
            bit_masks[token_ids], line_starts
        ).view(np.int64)
    return pa.record_batch(
        columns | {"wide_bitmap": _wide_bitmaps(hashes[1], token_ids, sizes)}
    )


def _wide_bitmaps(
    hashes: np.ndarray, token_ids: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Build wide bitmaps for consecutive lines of `sizes` tokens, with null for short lines."""
    is_long = sizes >= LONG_LINE_TOKENS
    bit_positions = hashes[token_ids[np.repeat(is_long, sizes)]] % np.uint64(
        64 * WIDE_BITMAP_WORDS
    )
    bitmaps = np.zeros((is_long.sum(), WIDE_BITMAP_WORDS), np.uint64)
    bitmap_indices = np.repeat(np.arange(len(bitmaps)), sizes[is_long])
    np.bitwise_xor.at(
        bitmaps,
        (bitmap_indices, bit_positions // 64),
        np.uint64(1) << bit_positions % 64,
    )
    packed_bitmaps = pa.array([bitmap.tobytes() for bitmap in bitmaps], pa.binary())
    return packed_bitmaps.take(pa.array(np.cumsum(is_long) - 1, mask=~is_long))
