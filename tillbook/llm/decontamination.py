"""Find passages of benchmark questions and answers in documents, by one Aho-Corasick automaton.

Both sides are normalised to words: A to Z become lower case, and every ASCII character but letters
and digits separates. Each word of the benchmark gets a code of two symbols, and all other words
share one more. The automaton holds the coded windows of all items and reads each coded document
once. A match thus ends at a word number, which leads back to offsets in the original text.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat
from math import isqrt
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import arrow_function, objects
from tillbook.llm.frames import restore, set_aside, utf8
from tillbook.llm.words import merge_spans, word_bounds
from tillbook.scratch import checkpoint

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()
_OTHER_WORD = "\x01\x01"

_SPANS = pa.list_(
    pa.struct(dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int32()))
)
_FINDINGS = pa.struct(
    {"n_words": pa.int64(), "spans": _SPANS, "items": pa.list_(pa.string())}
)
_FINDINGS_TYPE = (
    "struct<n_words: bigint, "
    "spans: array<struct<first_word: int, end_word: int, start: int, end: int>>, "
    "items: array<string>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
    automaton_bytes: int = 2**20,
) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    A window is `window_words` consecutive words of one of an item's texts, such as its question or
    its answer; a shorter text is one window. A document's word is hit if it lies in an occurrence
    of a window. The new columns are `n_words`, `n_hit`, `contaminated`, the `item_ids` with such
    windows as sorted strings, and the maximal `hit_spans`. These are half-open and count from 0,
    in words (`first_word`, `end_word`) and in characters of the original text (`start`, `end`).

    Documents are never shuffled. The benchmark is measured before it is collected and broadcast: an
    automaton takes about `automaton_bytes` of its text, and some 250 times that in each worker's
    memory. A larger benchmark is dealt into several, with one scan each and the same result.

    Null texts have no words, on either side. An item without an id hits words but isn't listed,
    and rows that share an id are one item. Each document row is judged on its own, so repeated rows
    stay repeated. An empty benchmark hits nothing, and no documents give no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col(item_column).cast("string").alias("item"),
        F.explode(F.array(*map(utf8, item_text_columns))).alias("text"),
    )
    items = items.filter(F.length("text") > 0).distinct()
    parts = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // automaton_bytes + 1

    rows = set_aside(
        documents, text=utf8(text_column), found=F.lit(None).cast(_FINDINGS_TYPE)
    )
    for part in range(parts):
        rows = checkpoint(rows) if part else rows
        part_items = items.filter(F.pmod(F.xxhash64("item", "text"), parts) == part)
        rows = rows.withColumn("found", _scan(part_items, window_words))
    n_hit = "aggregate(found.spans, 0L, (sum, span) -> sum + span.end_word - span.first_word)"
    results = {
        "n_words": F.col("found.n_words"),
        "n_hit": F.expr(n_hit),
        "contaminated": F.size("found.spans") > 0,
        "item_ids": F.col("found.items"),
        "hit_spans": F.col("found.spans"),
    }
    return restore(rows, documents, results)


def normalised_words(text: bytes) -> list[bytes]:
    """The words of a text in the form in which they are compared."""
    return text.translate(_NORMALISE).split()


class _Windows(NamedTuple):
    """The `codes` of the benchmark's words, and the automaton that gives each window's items."""

    codes: dict[bytes, str]
    automaton: ahocorasick.Automaton

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, frozenset[str]]]:
        """The first word, end word and items of each occurrence of a window."""
        if self.codes:
            coded = "".join(map(self.codes.get, words, repeat(_OTHER_WORD)))
            for last_symbol, (length, items) in self.automaton.iter(coded):
                yield last_symbol // 2 + 1 - length, last_symbol // 2 + 1, items


def _build_windows(
    items: Iterable[tuple[str | None, bytes]], window_words: int
) -> _Windows:
    worded = [(item, normalised_words(bytes(text))) for item, text in items]
    vocabulary = dict.fromkeys(word for _, words in worded for word in words)
    # The two symbols come from different alphabets, so a match can't start inside a word.
    base = isqrt(len(vocabulary)) + 1
    codes = {
        w: chr(2 + n // base) + chr(2 + base + n % base)
        for n, w in enumerate(vocabulary)
    }

    owners = {}
    for item, words in worded:
        coded = "".join(map(codes.get, words))
        length = min(window_words, len(words)) or 1
        for start in range(len(words) - length + 1):
            owners.setdefault(coded[2 * start : 2 * (start + length)], set()).add(item)
    automaton = ahocorasick.Automaton()
    for window, its_items in owners.items():
        automaton.add_word(window, (len(window) // 2, frozenset(its_items - {None})))
    automaton.make_automaton()
    return _Windows(codes, automaton)


def _scan(items: DataFrame, window_words: int) -> Column:
    """The findings in `text` for these items, together with what was `found` in it before."""
    context = items.sparkSession.sparkContext
    shared = context.broadcast(tuple(_build_windows(items.collect(), window_words)))

    def scan_one(windows: _Windows, text: bytes, before: dict | None) -> tuple:
        words = normalised_words(text)
        hits = list(windows.find(words))
        if before:
            earlier_items = frozenset(before["items"])
            hits += [
                (s["first_word"], s["end_word"], earlier_items) for s in before["spans"]
            ]
        if not hits:
            return len(words), [], []
        firsts, ends, item_sets = zip(*hits)
        spans = _in_original(text, *merge_spans(np.array(firsts), np.array(ends)))
        return len(words), spans, sorted(frozenset().union(*set(item_sets)))

    @arrow_function(_FINDINGS_TYPE)
    def scan(texts: pa.Array, found: pa.Array) -> pa.Array:
        windows = repeat(_Windows(*shared.value))
        return pa.array(
            list(map(scan_one, windows, objects(texts), found.to_pylist())), _FINDINGS
        )

    return scan("text", "found")


def _in_original(
    text: bytes, first_words: np.ndarray, end_words: np.ndarray
) -> list[tuple]:
    """Give spans of words their character offsets in the text as it was before normalising."""
    starts, ends = word_bounds(text, _SEPARATORS)
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    offsets = np.stack([starts[first_words], ends[end_words - 1]])
    offsets -= np.searchsorted(continuation_bytes, offsets)
    return list(zip(first_words, end_words, *offsets))
