"""Group near-duplicate documents by SimHash fingerprint, using pivot distances to prune pairs.

Each fingerprint's coordinates are its Hamming distances to 64 reference fingerprints, the pivots.
By the triangle inequality, the difference in any coordinate is a lower bound on the distance
between two fingerprints. A pair is pruned if its largest coordinate difference exceeds the
threshold, and the exact Hamming distance is computed only for the remaining candidates.

The coordinates also provide blocking keys for candidate generation. The first pivot is zero, and
the next 32 (the narrow pivots) each set a disjoint pair of bits. Relative to the first coordinate,
flipping one bit changes just one of those 32. When they are split into bands, two fingerprints
within k bits therefore agree in all but at most k bands, and share the cell (hash bucket) that
excludes those bands. There are no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    nondeterministic_arrow_udf,
    list_array,
    to_object_array,
    is_run_start,
    pairs_in_ranges,
)
from tillbook.llm.frames import DOCUMENT_KEY, with_document_key, restore, to_utf8_bytes
from tillbook.llm.tiles import Columns, map_groups, assign_tiles
from tillbook.operators.components import EDGE_SCHEMA, connected_components, merge_links
from tillbook.operators.joins import lookup_join, lookup_join_materialized
from tillbook.scratch import checkpoint

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42

_NUM_NARROW_PIVOTS = FINGERPRINT_BITS // 2
PIVOTS = np.array(
    [
        0,
        *(0b11 << 2 * i for i in range(_NUM_NARROW_PIVOTS)),
        *(
            xxhash.xxh64_intdigest(b"pivot", seed)
            for seed in range(_NUM_NARROW_PIVOTS - 1)
        ),
    ],
    np.uint64,
)

# Probability that two unrelated fingerprints have the same popcount over a narrow pivot's two bits.
_COLLISION_PROBABILITY = 3 / 8
_TARGET_CELL_SIZE = 16
_MAX_CELLS_PER_FINGERPRINT = 64
_PIVOTS_PER_BATCH = 8
_SHINGLES_PER_BATCH = 2**15


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 1024,
) -> DataFrame:
    """Return only the id, bigint `fingerprint` and `component_id` of each row.

    Fingerprints are connected if at most `max_distance` bits differ, and `component_id` is the
    minimum id in the connected component. Null texts and texts with no words have fingerprint zero
    and are matched like any other. Duplicate rows are preserved. Null ids are ignored in the
    minimum, so `component_id` is null only if every id in the component is null. Empty input yields
    empty output.
    """
    fingerprints = checkpoint(
        documents.select(
            F.col(id_column).alias("member"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    grouped = _with_component_min(fingerprints, max_distance, tile_rows)
    return grouped.select("member", "fingerprint", "least").toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` component: the one with the minimum id.

    Null ids sort last, and ties are broken by a hash of the text.
    """
    keyed = with_document_key(documents, id_column, text_column)
    fingerprints = checkpoint(
        keyed.select(
            F.struct(*DOCUMENT_KEY).alias("member"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    affected_keys = checkpoint(
        _with_component_min(fingerprints, max_distance, tile_rows)
        .select("member.*", (F.col("member") == F.col("least")).alias("stays"))
        .groupBy(*DOCUMENT_KEY, "stays")
        .count()
        .filter("NOT stays OR count > 1")
    )
    deduped = lookup_join_materialized(keyed, affected_keys, DOCUMENT_KEY, "left_anti")
    if not (duplicate_keys := affected_keys.filter("stays")).isEmpty():
        duplicate_rows = lookup_join_materialized(
            keyed, duplicate_keys, DOCUMENT_KEY, "left_semi"
        )
        deduped = deduped.unionByName(duplicate_rows.dropDuplicates(DOCUMENT_KEY))
    return restore(deduped, documents, {})


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: each bit is set if over half of the shingles' XXH64 hashes set it.

    A shingle is an n-gram of whitespace-separated words, ASCII-lowercased and joined by spaces.
    Repeated shingles count each time. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        length = min(shingle_words, len(words)) or 1
        n_shingles = len(words) - length + 1
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
            stop = min(start + _SHINGLES_PER_BATCH, n_shingles)
            shingles = map(
                b" ".join, zip(*(words[start + i : stop + i] for i in range(length)))
            )
            digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SHINGLE_SEED)))
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
                -1, FINGERPRINT_BITS
            )
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    @nondeterministic_arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(compute_simhash, to_object_array(texts)))
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return simhash(to_utf8_bytes(text))


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return a Hamming distance matrix with one row per fingerprint and one column per pivot."""
    columns = [
        np.bitwise_count(fingerprints.view(np.uint64) ^ pivot) for pivot in PIVOTS
    ]
    return np.column_stack(columns).astype(np.int8)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    tile_rows: int = 1024,
    n_bands: int | None = None,
) -> DataFrame:
    """Return edges between distinct fingerprints that preserve the near-duplicate components.

    Each task emits a spanning forest rather than every matching pair, and oversized cells are split
    into tiles. A higher `n_bands` gives more, smaller cells. Neither `tile_rows` nor `n_bands`
    affects connectivity.
    """
    if not 0 <= max_distance < _NUM_NARROW_PIVOTS:
        raise ValueError(
            f"the distance must be from 0 to {_NUM_NARROW_PIVOTS - 1} bits"
        )
    n_bands = n_bands or _choose_band_count(fingerprints.count(), max_distance)
    if n_bands <= max_distance:
        raise ValueError("there must be more bands than differing bits")
    cells = _cell_hashes(F.col("fingerprint"), n_bands, max_distance)
    with_cells = fingerprints.select("fingerprint", cells.alias("cells"))
    members = checkpoint(with_cells).select(
        "fingerprint", F.explode("cells").alias("cell")
    )
    tiled = assign_tiles(members, None, ["cell"], F.xxhash64("fingerprint"), tile_rows)

    def find_edges(groups: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
        return merge_links(
            pairs
            for batch in groups
            for pairs in _find_close_pairs(batch, max_distance)
        )

    keyed = tiled.select(
        F.xxhash64("cell", "tile").alias("tile"), "is_left", "fingerprint"
    )
    return map_groups(keyed, "tile", find_edges, EDGE_SCHEMA)


def _with_component_min(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Add each component's minimum `member` as `least`, searching only distinct fingerprints."""
    aggregations = [F.min("member").alias("least"), F.count("*").alias("rows")]
    distinct = checkpoint(fingerprints.groupBy("fingerprint").agg(*aggregations))
    components = connected_components(
        link_fingerprints(distinct, max_distance, tile_rows)
    )
    node_roots = components.union(
        components.selectExpr("leader AS node", "leader").distinct()
    )
    duplicates = checkpoint(
        distinct.join(node_roots.toDF("fingerprint", "leader"), "fingerprint", "left")
        .filter("leader IS NOT NULL OR rows > 1")
        .select(
            "fingerprint", "least", F.coalesce("leader", "fingerprint").alias("leader")
        )
    )
    component_mins = duplicates.groupBy("leader").agg(F.min("least").alias("least"))
    min_lookup = lookup_join(duplicates.drop("least"), component_mins, ["leader"]).drop(
        "leader"
    )
    joined = lookup_join(fingerprints, min_lookup, ["fingerprint"], "left")
    return joined.withColumn("least", F.coalesce("least", "member"))


def _choose_band_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the fewest bands that meet the target cell size, subject to the cell count limit."""
    for n_bands in range(max_distance + 1, _NUM_NARROW_PIVOTS + 1):
        n_key_coordinates = _NUM_NARROW_PIVOTS * (n_bands - max_distance) / n_bands
        if (
            n_fingerprints * _COLLISION_PROBABILITY**n_key_coordinates
            <= _TARGET_CELL_SIZE
            or comb(n_bands + 1, max_distance) > _MAX_CELLS_PER_FINGERPRINT
        ):
            break
    return n_bands


def _cell_hashes(fingerprints: Column, n_bands: int, max_distance: int) -> Column:
    """Hash the remaining narrow-pivot coordinates for each combination of excluded bands."""
    band_ids = np.arange(_NUM_NARROW_PIVOTS) % n_bands
    mask = [
        ~np.isin(band_ids, excluded)
        for excluded in combinations(range(n_bands), max_distance)
    ]
    weights = np.random.default_rng(0).integers(2**63, size=np.shape(mask)) * mask

    @nondeterministic_arrow_udf("array<bigint>")
    def hash_cells(values: pa.Array) -> pa.Array:
        pivot_distances = compute_pivot_distances(values.to_numpy())
        coordinates = (
            pivot_distances[:, 1 : _NUM_NARROW_PIVOTS + 1] - pivot_distances[:, :1]
        )
        return list_array(
            (coordinates @ weights.T).ravel(), [len(weights)] * len(values)
        )

    return hash_cells(fingerprints)


def _find_close_pairs(batch: Columns, max_distance: int) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs within `max_distance` bits for each tile in the batch."""
    fingerprints = batch["fingerprint"]
    pivot_distances = compute_pivot_distances(fingerprints)
    # Sort by the first coordinate to prune on it before generating candidate pairs.
    sort_key = (
        np.cumsum(is_run_start(batch["tile"])) * 2 * FINGERPRINT_BITS
        + pivot_distances[:, 0]
    )
    left_rows = np.flatnonzero(batch["is_left"])
    right_rows = np.flatnonzero(~batch["is_left"])
    right_rows = right_rows[np.argsort(sort_key[right_rows])]
    starts = np.searchsorted(
        sort_key[right_rows], sort_key[left_rows] - max_distance, "left"
    )
    stops = np.searchsorted(
        sort_key[right_rows], sort_key[left_rows] + max_distance, "right"
    )
    # The full-width pivots in the last columns are the most selective, so apply them first.
    pivot_batches = [
        part.copy()
        for part in np.split(
            pivot_distances[:, ::-1], FINGERPRINT_BITS // _PIVOTS_PER_BATCH, axis=1
        )
    ]
    for left, right in pairs_in_ranges(starts, stops):
        pairs = np.column_stack([left_rows[left], right_rows[right]])
        pairs = pairs.compress(np.less(*fingerprints[pairs].T), axis=0)
        for columns in pivot_batches:
            difference = columns.take(pairs[:, 0], axis=0) - columns.take(
                pairs[:, 1], axis=0
            )
            pairs = pairs.compress(
                np.abs(difference.T.copy()).max(axis=0) <= max_distance, axis=0
            )
        candidates = fingerprints[pairs]
        distance = np.bitwise_count(np.bitwise_xor(*candidates.T).view(np.uint64))
        yield candidates[distance <= max_distance]
