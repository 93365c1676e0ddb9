"""Group near-duplicate vectors using sorted random-hyperplane LSH passes (Charikar, 2002).

Each pass computes a 64-bit random-hyperplane hash per vector and sorts by it, which places similar
vectors close together. Each vector is compared by exact cosine similarity with a bounded window of
the vectors that follow it. The links from all passes are merged into connected components.

Vectors that share a hash prefix in a pass form a bucket, and the number of passes assumes that all
pairs in a bucket are compared. In dense regions a bucket can exceed the window. Oversized buckets
are compared exhaustively in tiles, in these passes and in extra ones based on the largest bucket.

A window can't cover every link in a large group, so links are then counted exactly within each
component. Members within half the threshold angle of the component's leader form its core. They all
link to each other and need no comparison, so only non-core members are compared against the
component, again in tiles.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import nondeterministic_arrow_udf, list_array, is_run_start
from tillbook.llm.frames import restore, stash_columns
from tillbook.llm.tiles import assign_tiles
from tillbook.operators.components import (
    EDGE_SCHEMA,
    reduce_to_stars,
    connected_components,
)
from tillbook.operators.joins import lookup_join, lookup_join_materialized
from tillbook.operators.ranks import with_position
from tillbook.scratch import checkpoint

_CODE_BITS = 64
_WINDOWS_PER_BLOCK = 4
_MIN_PASSES = 4
_PASSES_PER_BATCH = 3
_DIGEST_COLUMNS = ["digest_0", "digest_1"]
_BUCKET_KEY = ["space", "pass", "prefix"]
# Prevents rounding error from placing two vectors in a core when they are just below the threshold.
_CORE_MARGIN = 1e-9


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    window: int = 256,
    recall: float = 0.999,
    tile_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Add `n_links`, `component_id` (the component's minimum id) and `kept` (the row has that id).

    Two rows can link if they have the same vector dimension and label, and their double-precision
    cosine similarity is at least `threshold`. Pairs below it are never linked. The number of passes
    grows with the largest label group, so a pair at the threshold lands in one component with
    probability at least `recall`, for any vector distribution. A wider `window` needs fewer passes.

    A row has no links if its label is null, or its vector is null, empty, all zeros or has a null
    or non-finite element. Rows with the same label and vector always link, even if they share an
    id. A null id is never the minimum, and its row is kept only if it has no links. Empty input
    gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window >= 1):
        raise ValueError(
            "threshold and recall must be between 0 and 1, and the window positive"
        )
    df = stash_columns(
        vectors,
        id=F.col(id_column).cast("bigint"),
        vector=F.col(vector_column),
        label=F.col(label_column) if label_column else F.lit(0),
    )
    is_valid = F.isnotnull("label") & F.expr(
        "forall(vector, x -> abs(double(x)) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    digests = {
        name: F.when(is_valid, F.xxhash64(F.lit(name), "label", "vector"))
        for name in _DIGEST_COLUMNS
    }
    df = df.withColumns(digests)

    # Collapse exact duplicates into one point. Points are only compared within the same `space`.
    points = checkpoint(
        df.filter(is_valid)
        .groupBy(
            *_DIGEST_COLUMNS,
            F.xxhash64("label", F.size("vector")).alias("space"),
            "vector",
        )
        .agg(F.min("id").alias("least_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    max_space_size = points.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    n_passes = required_passes(max_space_size, threshold, window, recall)
    prefix_bits = _prefix_bits(max_space_size, window)
    entries = _build_lsh_entries(points, n_passes, prefix_bits, seed)
    leaders = connected_components(
        _link_neighbours(points, entries, threshold, window, n_passes)
    )
    if (
        max_bucket_size := _find_oversized_buckets(entries, window)
        .agg(F.max("count"))
        .first()[0]
    ):
        # Each member of an oversized bucket may depend on a single link, and all must be found.
        n_passes = required_passes(
            max_space_size, threshold, window, recall, pairs=max_bucket_size
        )
        entries = _build_lsh_entries(points, n_passes, prefix_bits, seed)
        oversized_entries = lookup_join(
            entries.select("node", *_BUCKET_KEY),
            _find_oversized_buckets(entries, window),
            _BUCKET_KEY,
        )
        leaders = _merge_within_buckets(
            points, oversized_entries, leaders, threshold, n_passes, tile_rows
        )
    joined = lookup_join(
        df,
        _summarise_groups(points, leaders, threshold, tile_rows),
        _DIGEST_COLUMNS,
        "left",
    )
    output_columns = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.coalesce("component_id", "id"),
        "kept": F.expr("n_links IS NULL OR (id = component_id) IS TRUE"),
    }
    return restore(joined, vectors, output_columns)


def required_passes(
    n_points: int, threshold: float, window: int, recall: float, pairs: int = 1
) -> int:
    """Return the passes needed to find all `pairs` at the threshold with probability `recall`.

    A pass over the `n_points` points finds a pair if both of its points are in the same bucket.
    """
    if n_points <= window + 1:
        return 1
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    collision_prob = min(bit_match_prob ** _prefix_bits(n_points, window), recall)
    return max(
        _MIN_PASSES,
        math.ceil(math.log((1 - recall) / pairs) / math.log1p(-collision_prob)),
    )


def _prefix_bits(n_points: int, window: int) -> int:
    """Return the prefix length that limits buckets to half a window for uniform points."""
    return math.ceil(math.log2(2 * max(n_points / window, 1)))


def _build_lsh_entries(
    points: DataFrame, n_passes: int, prefix_bits: int, seed: int
) -> DataFrame:
    """Return one row per point and `pass`, with its hash `code` and bucket `prefix`."""
    codes = _hyperplane_hashes(F.col("vector"), n_passes, seed).alias("codes")
    return (
        checkpoint(points.select("node", "space", "digest_0", codes))
        .select(
            "node", "space", "digest_0", F.posexplode("codes").alias("pass", "code")
        )
        .withColumn("prefix", F.shiftrightunsigned("code", _CODE_BITS - prefix_bits))
    )


def _find_oversized_buckets(entries: DataFrame, window: int) -> DataFrame:
    """Return the buckets too large for one window to cover, with their point `count`."""
    return entries.groupBy(*_BUCKET_KEY).count().filter(F.col("count") > window + 1)


def _link_neighbours(
    points: DataFrame, entries: DataFrame, threshold: float, window: int, n_passes: int
) -> DataFrame:
    """Return edges with the same connectivity as the links within the windows of all passes.

    Only the hash codes are sorted. The result is split into blocks that overlap by one window, so
    no neighbour is lost at a boundary and task size is unaffected by label skew. Each pass shuffles
    the vectors once, so passes run in small batches to limit disk usage.
    """
    ranked = with_position(
        entries.drop("prefix"), ["space", "pass", "code", "digest_0"]
    )
    block_size = window * _WINDOWS_PER_BLOCK
    block_ids = f"array_distinct(array(position DIV {block_size}, (position - {window}) DIV {block_size}))"

    def find_block_edges(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        nodes = block["node"].to_numpy()
        run_starts = np.flatnonzero(
            is_run_start(block["space"].to_numpy(), block["pass"].to_numpy())
        )
        star_edges = []
        for run_start, run_end in zip(run_starts, [*run_starts[1:], len(block)]):
            unit_vectors = _l2_normalise(block["vector"][run_start:run_end])
            for start in range(0, len(unit_vectors), window):
                similarities = (
                    unit_vectors[start : start + window]
                    @ unit_vectors[start : start + 2 * window].T
                )
                pairs = np.argwhere(
                    np.tril(np.triu(similarities >= threshold, 1), window)
                )
                star_edges.append(reduce_to_stars(nodes[run_start + start + pairs]))
        return pa.table(
            list(reduce_to_stars(np.concatenate(star_edges)).T), ["node", "leader"]
        )

    def find_batch_edges(pass_batch: tuple[int, ...]) -> DataFrame:
        return checkpoint(
            ranked.filter(F.col("pass").isin(*pass_batch))
            .join(points.select("node", "vector"), "node")
            .withColumn("block", F.explode(F.expr(block_ids)))
            .drop("code", "digest_0")
            .groupBy("block")
            .applyInArrow(find_block_edges, EDGE_SCHEMA)
        )

    return reduce(
        DataFrame.union,
        map(find_batch_edges, batched(range(n_passes), _PASSES_PER_BATCH)),
    )


def _merge_within_buckets(
    points: DataFrame,
    entries: DataFrame,
    leaders: DataFrame,
    threshold: float,
    n_passes: int,
    tile_rows: int,
) -> DataFrame:
    """Return `leaders` updated with all links within the buckets of these entries.

    To bound disk usage, each batch of passes holds about as many vectors as a few full passes.
    """
    entries = checkpoint(entries.select("node", *_BUCKET_KEY))
    batch_size = n_passes * _PASSES_PER_BATCH * points.count() // entries.count()
    for pass_batch in batched(range(n_passes), min(batch_size, n_passes)):
        members = checkpoint(
            entries.filter(F.col("pass").isin(*pass_batch))
            .join(leaders, "node", "left")
            .withColumn("leader", F.coalesce("leader", "node"))
        )
        edges = checkpoint(_link_components(points, members, threshold, tile_rows))
        if not edges.isEmpty():
            leaders = connected_components(leaders.unionByName(edges))
    return leaders


def _link_components(
    points: DataFrame, members: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return edges between the leaders of components that are linked within a bucket.

    Members of a bucket's largest component aren't compared with each other, so a group already
    merged by the windowed search costs at most its size times the rest of the bucket.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        leaders, is_left = (tile[name].to_numpy() for name in ("leader", "is_left"))
        unit_vectors = _l2_normalise(tile["vector"])
        left = leaders[is_left]
        right = leaders[~is_left]
        is_linked = (unit_vectors[is_left] @ unit_vectors[~is_left].T >= threshold) & (
            left[:, None] != right
        )
        left_indices, right_indices = np.nonzero(is_linked)
        star_edges = reduce_to_stars(
            np.column_stack([left[left_indices], right[right_indices]])
        )
        return pa.table(list(star_edges.T), ["node", "leader"])

    component_sizes = members.groupBy(*_BUCKET_KEY, "leader").count()
    largest_components = component_sizes.groupBy(*_BUCKET_KEY).agg(
        F.expr("max(struct(count, leader)).leader AS largest")
    )
    members = lookup_join(members, largest_components, _BUCKET_KEY)
    return (
        assign_tiles(
            members.filter("leader != largest"),
            members,
            _BUCKET_KEY,
            F.xxhash64("node"),
            tile_rows,
        )
        .join(points.select("node", "vector"), "node")
        .drop("node", "largest")
        .groupBy(*_BUCKET_KEY, "tile")
        .applyInArrow(find_tile_edges, EDGE_SCHEMA)
    )


def _summarise_groups(
    points: DataFrame, leaders: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return the digest, `n_links` and `component_id` of each point with a duplicate or a link."""
    leaders = leaders.unionByName(
        leaders.selectExpr("leader AS node", "leader").distinct()
    )
    grouped = checkpoint(
        points.join(leaders, "node", "left")
        .filter("leader IS NOT NULL OR copies > 1")
        .withColumn("leader", F.coalesce("leader", "node"))
    )
    centres = grouped.filter("node = leader").selectExpr("leader", "vector AS centre")
    core_threshold = math.cos(math.acos(threshold) / 2) + _CORE_MARGIN
    members = checkpoint(
        lookup_join_materialized(grouped, centres, ["leader"])
        .withColumn(
            "in_core",
            _cosine_similarity(F.col("vector"), F.col("centre")) >= core_threshold,
        )
        .drop("centre")
    )
    components = members.groupBy("leader").agg(
        F.min("least_id").alias("component_id"),
        F.expr("sum(if(in_core, copies, 0)) AS core_rows"),
    )
    n_links = "if(in_core, core_rows, copies) - 1 + coalesce(outer_links, 0) AS n_links"
    return (
        lookup_join(members, components, ["leader"])
        .join(_count_non_core_links(members, threshold, tile_rows), "node", "left")
        .selectExpr(*_DIGEST_COLUMNS, n_links, "component_id")
    )


def _count_non_core_links(
    members: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Count each node's linked rows, over pairs with at least one point outside the core."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_left", "descending")])
        columns = ("node", "copies", "in_core", "is_left")
        nodes, copies, in_core, is_left = (tile[name].to_numpy() for name in columns)
        unit_vectors = _l2_normalise(tile["vector"])
        left = slice(is_left.sum())
        right = slice(is_left.sum(), None)
        is_linked = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
            nodes[left, None] != nodes[right]
        )
        link_counts = np.concatenate(
            [is_linked @ copies[right], copies[left] @ is_linked * in_core[right]]
        )
        return pa.table(
            {"node": nodes[link_counts > 0], "links": link_counts[link_counts > 0]}
        )

    members = members.select("leader", "node", "copies", "in_core", "vector")
    return (
        assign_tiles(
            members.filter("NOT in_core"),
            members,
            ["leader"],
            F.xxhash64("node"),
            tile_rows,
        )
        .groupBy("leader", "tile")
        .applyInArrow(count_tile_links, "node bigint, links bigint")
        .groupBy("node")
        .agg(F.sum("links").alias("outer_links"))
    )


def _hyperplane_hashes(vector: Column, n_passes: int, seed: int) -> Column:
    """Return one 64-bit hash per pass, with one sign bit per random hyperplane projection."""

    @nondeterministic_arrow_udf("array<bigint>")
    def hash_udf(vectors: pa.Array) -> pa.Array:
        codes = np.empty((len(vectors), n_passes), np.int64)
        for indices in _indices_by_dimension(vectors):
            unit_vectors = _l2_normalise(vectors.take(indices))
            rng = np.random.default_rng(seed)
            for pass_index in range(n_passes):
                sign_bits = (
                    unit_vectors
                    @ rng.standard_normal((unit_vectors.shape[1], _CODE_BITS))
                    > 0
                )
                codes[indices, pass_index] = np.packbits(sign_bits).view(">i8")
        return list_array(codes.ravel(), [n_passes] * len(vectors))

    return hash_udf(vector)


def _cosine_similarity(left: Column, right: Column) -> Column:
    @nondeterministic_arrow_udf("double")
    def cosine_udf(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        similarities = np.empty(len(left_vectors))
        for indices in _indices_by_dimension(left_vectors):
            similarities[indices] = np.vecdot(
                _l2_normalise(left_vectors.take(indices)),
                _l2_normalise(right_vectors.take(indices)),
            )
        return pa.array(similarities)

    return cosine_udf(left, right)


def _indices_by_dimension(vectors: pa.Array) -> Iterator[np.ndarray]:
    dimensions = pc.list_value_length(vectors).to_numpy()
    return (
        np.flatnonzero(dimensions == dimension) for dimension in np.unique(dimensions)
    )


def _l2_normalise(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return same-dimension vectors as unit rows, scaling first so that squaring can't overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
