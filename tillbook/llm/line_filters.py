"""Executor-side filters that select candidate pairs from lines that share a token.

A posting is one token of one line's prefix, and a group holds postings of the same token. These
filters never discard a similar pair at the first token that its lines share.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    is_singleton_run,
    is_run_start,
    argsort_hashes,
    pairs_in_ranges,
    positions_in_runs,
    chunk_by_size,
)
from tillbook.llm.frames import DOCUMENT_KEY
from tillbook.llm.tiles import Columns
from tillbook.llm.words import split_on_whitespace

LINE_KEY = [*DOCUMENT_KEY, "line"]
EARLIER_LINE_KEY = [f"earlier_{name}" for name in LINE_KEY]
CANDIDATE_SCHEMA = (
    "doc bigint, variant bigint, line int, "
    "earlier_doc bigint, earlier_variant bigint, earlier_line int, distance int"
)

CandidateSearch = Callable[[Columns, Fraction], Iterator[pa.RecordBatch]]

# About 200 tokens saturate a 128-bit bitmap, so lines at least this long also get a 512-bit one.
LONG_LINE_TOKENS = 150
WIDE_BITMAP_WORDS = 8

POSTING_FIELDS = {
    "group": "i8",
    "position": "i4",
    "doc": "i8",
    "variant": "i8",
    "line": "i4",
    "size": "i4",
    "bitmap_0": "i8",
    "bitmap_1": "i8",
    "wide_bitmap": f"V{8 * WIDE_BITMAP_WORDS}",
}

_INITIAL_SEARCH_WINDOW = 32
_POSTINGS_PER_BATCH = 2**16


def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each line's `groups` into postings, numbering prefix positions from `position`."""
    for batch in batches:
        lengths = batch["groups"].value_lengths().to_numpy()
        for chunk in chunk_by_size(lengths, _POSTINGS_PER_BATCH):
            lines = batch[chunk]
            repeated_lines = lines.drop_columns("groups").take(
                np.arange(len(lines)).repeat(lengths[chunk])
            )
            columns = dict(zip(repeated_lines.column_names, repeated_lines.columns)) | {
                "group": lines["groups"].flatten(),
                "position": (
                    positions_in_runs(lengths[chunk]) + repeated_lines["position"]
                ).astype(np.int32),
            }
            yield pa.record_batch(columns)


def group_postings(postings: Columns) -> Columns:
    """Sort postings by group and drop singleton groups.

    The input `wide_bitmap` has entries for long lines only; the output has one per posting.
    """
    order = argsort_hashes(postings["group"])
    order = order[~is_singleton_run(postings["group"][order])]
    sorted_postings = {
        name: values[order]
        for name, values in postings.items()
        if name != "wide_bitmap"
    }
    is_long = sorted_postings["size"] >= LONG_LINE_TOKENS
    wide_bitmaps = np.empty(len(order), object)
    bitmap_indices = np.cumsum(postings["size"] >= LONG_LINE_TOKENS) - 1
    wide_bitmaps[is_long] = postings["wide_bitmap"][
        bitmap_indices[order[is_long]]
    ].astype(object)
    return sorted_postings | {"wide_bitmap": wide_bitmaps}


def find_all_candidates(
    postings: Columns, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield all candidate pairs between the left and right postings of each group."""
    probes = np.flatnonzero(postings["is_left"])
    targets = np.flatnonzero(~postings["is_left"])
    targets, starts, stops = _length_filter(postings, probes, targets, threshold)
    for probe_idx, target_idx in pairs_in_ranges(starts, stops):
        passing_idx, distance = _pair_filters(
            postings, probes[probe_idx], targets[target_idx], threshold
        )
        yield _to_candidate_batch(
            postings,
            probes[probe_idx[passing_idx]],
            targets[target_idx[passing_idx]],
            distance,
        )


def find_best_candidates(
    postings: Columns, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield one candidate for each posting that has any in its group.

    Each posting scans its group in growing windows and takes the closest candidate from the first
    window that has one. In a group of similar lines, this stops after only a few comparisons.
    """
    probes = np.arange(len(postings["group"]))
    targets, starts, stops = _length_filter(postings, probes, probes, threshold)
    window_size = _INITIAL_SEARCH_WINDOW
    while len(probes):
        is_active = starts + window_size < stops
        for probe_idx, target_idx in pairs_in_ranges(
            starts, np.minimum(starts + window_size, stops)
        ):
            passing_idx, distance = _pair_filters(
                postings, probes[probe_idx], targets[target_idx], threshold
            )
            probe_idx = probe_idx[passing_idx]
            target_idx = target_idx[passing_idx]
            best = np.lexsort([distance, probe_idx])[is_run_start(probe_idx)]
            is_active[probe_idx] = False
            yield _to_candidate_batch(
                postings,
                probes[probe_idx[best]],
                targets[target_idx[best]],
                distance[best],
            )
        probes = probes[is_active]
        starts = starts[is_active] + window_size
        stops = stops[is_active]
        window_size *= 4


def are_similar(
    left_texts: pa.Array, right_texts: pa.Array, threshold: Fraction
) -> np.ndarray:
    """Return whether the exact Jaccard similarity of each text pair is at least `threshold`."""
    words, row_indices = split_on_whitespace(
        pa.concat_arrays([left_texts, right_texts])
    )
    token_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    side, pair_ids = np.divmod(row_indices, len(left_texts))
    packed_keys = np.sort((pair_ids << 31 | token_ids) << 1 | side)
    # After deduplication, each token appears once per pair, or twice if it is in both texts.
    packed_keys = packed_keys[is_run_start(packed_keys)] >> 1
    is_first = is_run_start(packed_keys)
    union_sizes = np.bincount(packed_keys[is_first] >> 31, minlength=len(left_texts))
    intersection_sizes = np.bincount(
        packed_keys[~is_first] >> 31, minlength=len(left_texts)
    )
    numerator, denominator = threshold.as_integer_ratio()
    return intersection_sizes * denominator >= union_sizes * numerator


def _length_filter(
    postings: Columns, probes: np.ndarray, targets: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort targets by group and size, and find each probe's range of size-compatible targets."""
    numerator, denominator = threshold.as_integer_ratio()
    group_offset = np.cumsum(is_run_start(postings["group"])) << 32
    size = postings["size"].astype(np.int64)
    targets = targets[np.argsort((group_offset + size)[targets])]
    sort_keys = (group_offset + size)[targets]
    min_size = -(-size * numerator // denominator)
    max_size = np.minimum(size * denominator // numerator, 2**31)
    starts = np.searchsorted(sort_keys, (group_offset + min_size)[probes], "left")
    return (
        targets,
        starts,
        np.searchsorted(sort_keys, (group_offset + max_size)[probes], "right"),
    )


def _pair_filters(
    postings: Columns, probes: np.ndarray, targets: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and bitmap Hamming distances of pairs that may match an earlier line.

    The positional filter bounds the overlap by the number of tokens from the shared token onward.
    The bitmap filter also bounds it, since each differing bit implies a token that only one line
    contains (Sandes et al., "Bitmap Filter", 2017).
    """
    numerator, denominator = threshold.as_integer_ratio()

    def get_pair_values(name: str) -> tuple[np.ndarray, np.ndarray]:
        return postings[name][probes], postings[name][targets]

    (probe_size, target_size), (probe_position, target_position) = get_pair_values(
        "size"
    ), get_pair_values("position")
    total_size = probe_size.astype(np.int64) + target_size
    distance = sum(
        np.bitwise_count(np.bitwise_xor(*get_pair_values(name)).view(np.uint64))
        for name in ("bitmap_0", "bitmap_1")
    )
    remaining_tokens = np.minimum(
        probe_size - probe_position, target_size - target_position
    )
    max_overlap = np.minimum(remaining_tokens, (total_size - distance) >> 1)
    passing_idx = np.flatnonzero(
        (max_overlap * (numerator + denominator) >= total_size * numerator)
        & (probes != targets)
    )

    probes, targets = probes[passing_idx], targets[passing_idx]
    is_earlier = np.zeros(len(passing_idx), bool)
    for probe_values, target_values in map(get_pair_values, reversed(LINE_KEY)):
        is_earlier = (target_values < probe_values) | (
            (target_values == probe_values) & is_earlier
        )

    are_long = is_earlier & (np.minimum(*get_pair_values("size")) >= LONG_LINE_TOKENS)
    probe_values, target_values = (
        np.frombuffer(b"".join(side[are_long]), "u8")
        for side in get_pair_values("wide_bitmap")
    )
    distance = distance[passing_idx].astype(np.int64)
    total_size = total_size[passing_idx]
    distance[are_long] = (
        np.bitwise_count(probe_values ^ target_values)
        .reshape(-1, WIDE_BITMAP_WORDS)
        .sum(axis=1)
    )
    is_candidate = is_earlier & (
        (total_size - distance) * (numerator + denominator)
        >= 2 * total_size * numerator
    )
    return passing_idx[is_candidate], distance[is_candidate]


def _to_candidate_batch(
    postings: Columns, probes: np.ndarray, targets: np.ndarray, distance: np.ndarray
) -> pa.RecordBatch:
    key_columns = [
        postings[name][side] for side in (probes, targets) for name in LINE_KEY
    ]
    return pa.record_batch(
        [*key_columns, distance.astype(np.int32)],
        [*LINE_KEY, *EARLIER_LINE_KEY, "distance"],
    )
