"""Remove lines that resemble an earlier line, found by an exact set-similarity join.

The join is that of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
A line's tokens are ordered by their rarity in the corpus. Two similar lines must then share a token
in their prefixes, early enough in both, and be of like length. Pairs that pass these filters are
verified on the tokens themselves.

A line goes as soon as one earlier match is known, so a large family of similar lines is never
paired up. Lines with equal token sets are joined once. Each line then tries only its likeliest
candidate, and the few that this leaves undecided are set against all of theirs.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import line_filters
from tillbook.llm.arrays import (
    is_singleton_run,
    with_memory_release,
    list_array,
    is_run_start,
    rebatch_by_text_size,
)
from tillbook.llm.frames import DOCUMENT_KEY, with_document_key, restore
from tillbook.llm.line_filters import (
    CANDIDATE_SCHEMA,
    EARLIER_LINE_KEY,
    LINE_KEY,
    POSTING_FIELDS,
)
from tillbook.llm.line_signatures import distinct_lines
from tillbook.llm.parcels import map_buckets
from tillbook.llm.tiles import Columns, map_groups, assign_tiles
from tillbook.operators.joins import lookup_join, lookup_join_materialized, salted_join
from tillbook.scratch import checkpoint

_POSTING_COLUMNS = [
    *LINE_KEY,
    "size",
    "position",
    "bitmap_0",
    "bitmap_1",
    "wide_bitmap",
]
_POSTINGS_PER_BUCKET = 2**16


def remove_similar_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    ranked_tokens: int = 2**20,
    tile_rows: int = 2048,
) -> DataFrame:
    """Cut out each line whose Jaccard similarity to any earlier line reaches `threshold`.

    Lines end at line feeds and are ordered by document id, then by position. A line's tokens are
    its distinct whitespace-separated words, compared exactly. Lines are judged on the input, so the
    earlier line may be removed too. Returns every row, with the text that remains, the `n_lines` it
    had, and the numbers from 0 of its `removed_lines`.

    The `ranked_tokens` most frequent tokens at most are broadcast, at 16 bytes each, and all others
    count as equally rare. Lines that share a token meet in groups of about `tile_rows`. Neither
    setting changes the result.

    Lines without tokens always stay. A null text stays null and has no lines. Rows that are equal
    in id and text are one document and get the same result. Different texts under one id are
    ordered by their hash, and a null id comes last. No rows give no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    rows = with_document_key(documents, id_column, text_column)
    texts = rows.select(*DOCUMENT_KEY, "text")
    lines, postings = distinct_lines(texts, exact_threshold, ranked_tokens, tile_rows)
    buckets = postings // _POSTINGS_PER_BUCKET
    matched = _LineSimilarityJoin(
        texts, lines, exact_threshold, tile_rows
    ).later_matches(buckets)
    kept = _unmatched_lines_by_document(lines, matched, buckets)

    numbered = "sequence(0, array_size(lines) - 1)"
    others = f"array_except({numbered}, coalesce(originals, array()))"
    removed = rf"filter({others}, line -> lines[line] RLIKE r'[^\x20\x09-\x0D]')"
    remaining = f"transform(array_except({numbered}, removed), line -> lines[line])"
    judged = (
        rows.join(kept, DOCUMENT_KEY, "left")
        # A generator's output is computed once, however the expressions above it are rearranged.
        .withColumn("lines", F.explode(F.array(F.split("text", "\n")))).withColumn(
            "removed", F.expr(f"coalesce({removed}, array())")
        )
    )
    results = {
        text_column: F.array_join(F.expr(remaining), "\n"),
        "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint"),
        "removed_lines": F.col("removed"),
    }
    return restore(judged, documents, results)


class _LineSimilarityJoin:
    """The search for similar lines among `lines`, which are the distinct ones of `texts`."""

    def __init__(
        self, texts: DataFrame, lines: DataFrame, threshold: Fraction, tile_rows: int
    ):
        self.texts = texts
        self.lines = lines
        self.threshold = threshold
        self.tile_rows = tile_rows

    def later_matches(self, buckets: int) -> DataFrame:
        """The lines that match an earlier one. Their postings are dealt into so many `buckets`."""
        common = _frequent_token_postings(
            checkpoint(self.lines.filter("rare < size(prefix)"))
        )
        crowded = self._crowded_tokens(common)
        guesses = self._likeliest_candidates(
            _assign_join_groups(self.lines, common, crowded), buckets
        )
        matches = [self._verified(guesses)]

        # Any other line has met all those that share a token of its prefix, and has no candidate.
        doubtful = guesses.select(*LINE_KEY)
        if crowded is not None:
            in_crowds = lookup_join_materialized(
                common, crowded, ["token"], "left_semi"
            )
            doubtful = doubtful.unionByName(in_crowds.select(*LINE_KEY))
        undecided = checkpoint(
            lookup_join(
                self.lines, doubtful.subtract(matches[0]), LINE_KEY, "left_semi"
            )
        )

        # The first line of each part of a crowd is left over, and those may be a crowd again.
        count = undecided.count()
        while count > self.tile_rows:
            common = _frequent_token_postings(undecided)
            if (crowded := self._crowded_tokens(common)) is None:
                break
            guesses = self._likeliest_candidates(
                _assign_join_groups(undecided, common, crowded), buckets
            )
            matches.append(self._verified(guesses))
            undecided = checkpoint(undecided.join(matches[-1], LINE_KEY, "left_anti"))
            before, count = count, undecided.count()
            if count > before / 2:
                break
        if count:
            matches.append(self._verified(self._all_candidates(undecided)))
        return reduce(DataFrame.unionByName, matches)

    def _crowded_tokens(self, common: DataFrame) -> DataFrame | None:
        """The tokens that are in too many prefixes for one group, if any, and their `parts`."""
        parts = F.ceil(F.count("*") / self.tile_rows).alias("parts")
        crowded = checkpoint(common.groupBy("token").agg(parts).filter("parts > 1"))
        return None if crowded.isEmpty() else crowded

    def _likeliest_candidates(self, grouped: DataFrame, buckets: int) -> DataFrame:
        """At most one candidate per line, out of the lines that share one of its groups."""
        search = self._searching(line_filters.find_best_candidates)
        found = map_buckets(
            grouped,
            line_filters.build_postings,
            POSTING_FIELDS,
            "group",
            buckets,
            lambda unsorted: search(map(line_filters.group_postings, unsorted)),
            CANDIDATE_SCHEMA,
        )
        best = F.min(F.struct("distance", *EARLIER_LINE_KEY)).alias("best")
        return checkpoint(
            found.groupBy(*LINE_KEY).agg(best).select(*LINE_KEY, "best.*")
        )

    def _all_candidates(self, undecided: DataFrame) -> DataFrame:
        """Every candidate of the undecided lines.

        In the shorter line of a pair, the shared token lies in the lead of the prefix. So a token
        that isn't in the lead of one line is looked for only in the leads of the others.
        """
        top, bottom = self.threshold.as_integer_ratio()
        in_lead = F.expr(f"(size - position) * {top + bottom}L >= size * {2 * top}L")
        sought = F.when(in_lead, F.lit([True, False])).otherwise(F.lit([True]))
        probes = _explode_postings(undecided)
        targets = checkpoint(self._postings_near(probes))
        tiled = assign_tiles(
            probes.withColumn("lead", F.explode(sought)),
            targets.withColumn("lead", in_lead),
            ["token", "lead"],
            F.xxhash64(*LINE_KEY),
            self.tile_rows,
        )
        group = F.xxhash64("token", "lead", "tile").alias("group")
        search = self._searching(line_filters.find_all_candidates)
        postings = tiled.select(group, "is_left", *_POSTING_COLUMNS)
        found = map_groups(postings, "group", search, CANDIDATE_SCHEMA)
        return checkpoint(found.select(*LINE_KEY, *EARLIER_LINE_KEY).distinct())

    def _postings_near(self, probes: DataFrame) -> DataFrame:
        """The postings whose bitmap may be close enough to that of some probe of their token.

        A bit that all those probes set, or all leave clear, differs from every one of them or none.
        """
        halves = ("bitmap_0", "bitmap_1")
        bounds = [
            F.expr(f"bit_{how}({b}) AS {how}_{b}")
            for how in ("and", "or")
            for b in halves
        ]
        tokens = probes.groupBy("token").agg(F.max("size").alias("most"), *bounds)
        differing = " + ".join(
            f"bit_count((and_{b} & ~{b}) | ({b} & ~or_{b}))" for b in halves
        )
        top, bottom = self.threshold.as_integer_ratio()
        return (
            lookup_join(_explode_postings(self.lines), tokens, ["token"])
            .filter(
                f"({differing}) * {top + bottom}L <= (size + most) * {bottom - top}L"
            )
            .select(*probes.columns)
        )

    def _searching(self, search: line_filters.CandidateSearch) -> Callable:
        """The function by which a task applies `search` to its groups of postings."""
        threshold = self.threshold

        def candidates(groups: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
            return (
                batch
                for rows in groups
                for batch in search(rows, threshold)
                if len(batch)
            )

        return candidates

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """The lines that do match a candidate of theirs. Only their texts are paired up."""
        wanted = (
            candidates.select(*LINE_KEY)
            .union(candidates.select(*EARLIER_LINE_KEY))
            .distinct()
        )
        split = F.posexplode(F.split("text", "\n")).alias("line", "text")
        documents = lookup_join(
            self.texts,
            wanted.select(*DOCUMENT_KEY).distinct(),
            DOCUMENT_KEY,
            "left_semi",
        )
        texts = checkpoint(
            lookup_join(
                documents.select(*DOCUMENT_KEY, split), wanted, LINE_KEY, "left_semi"
            )
        )
        earlier_texts = texts.toDF(*EARLIER_LINE_KEY, "earlier_text")
        pairs = salted_join(candidates, earlier_texts, EARLIER_LINE_KEY).join(
            texts, LINE_KEY
        )
        threshold = self.threshold

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for slab in rebatch_by_text_size(batches):
                similar = line_filters.are_similar(
                    slab["text"], slab["earlier_text"], threshold
                )
                yield slab.select(LINE_KEY).filter(similar)

        pairs = pairs.select(*LINE_KEY, "text", "earlier_text")
        return checkpoint(
            pairs.mapInArrow(
                with_memory_release(verify), pairs.select(*LINE_KEY).schema
            )
        )


def _unmatched_lines_by_document(
    lines: DataFrame, matched: DataFrame, buckets: int
) -> DataFrame:
    """For each document that has any, its `originals`: the numbers of its unmatched `lines`."""

    def gather(buckets: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
        for places in buckets:
            order = np.lexsort([places[name] for name in reversed(LINE_KEY)])
            # A matched line is there more than once.
            order = order[is_singleton_run(*(places[name][order] for name in LINE_KEY))]
            firsts = np.flatnonzero(
                is_run_start(*(places[name][order] for name in DOCUMENT_KEY))
            )
            documents = {name: places[name][order[firsts]] for name in DOCUMENT_KEY}
            originals = list_array(
                places["line"][order], np.diff(firsts, append=len(order))
            )
            yield pa.record_batch(documents | {"originals": originals})

    both = (
        lines.select(*LINE_KEY)
        .unionByName(matched)
        .withColumn("key", F.xxhash64(*DOCUMENT_KEY))
    )
    fields = {name: POSTING_FIELDS[name] for name in LINE_KEY}
    schema = "doc bigint, variant bigint, originals array<int>"
    return map_buckets(both, iter, fields, "key", buckets, gather, schema)


def _assign_join_groups(
    lines: DataFrame, common: DataFrame, crowded: DataFrame | None
) -> DataFrame:
    """Stretches of the lines' prefixes, from `position` on, as the `groups` in which lines meet.

    A group is a token, or one part of a crowded token. `common` are these lines' common postings.
    """
    lines = lines.withColumn("position", F.lit(0))
    if crowded is None:
        return lines.selectExpr("prefix AS groups", *_POSTING_COLUMNS)
    rare = lines.selectExpr("slice(prefix, 1, rare) AS groups", *_POSTING_COLUMNS)
    group = F.xxhash64("token", F.pmod(F.xxhash64("token", *LINE_KEY), F.col("parts")))
    parted = lookup_join_materialized(common, crowded, ["token"], "left")
    return rare.unionByName(
        parted.select(F.array(group).alias("groups"), *_POSTING_COLUMNS)
    )


def _explode_postings(lines: DataFrame) -> DataFrame:
    """A row for each `token` of each line's prefix."""
    exploded = lines.select("*", F.posexplode("prefix").alias("position", "token"))
    return exploded.select("token", *_POSTING_COLUMNS)


def _frequent_token_postings(lines: DataFrame) -> DataFrame:
    """The postings of the few tokens that are frequent enough to be crowded."""
    common = "posexplode(slice(prefix, rare + 1, size(prefix))) AS (place, token)"
    exploded = lines.selectExpr("*", common).withColumn(
        "position", F.expr("rare + place")
    )
    return exploded.select("token", *_POSTING_COLUMNS)
