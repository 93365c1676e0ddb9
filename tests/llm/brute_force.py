"""Brute-force reference implementations used to verify the corpus operators."""

import math
import re
from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

import tiktoken
import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def find_duplicate_words(texts: list[str | None], window: int) -> list[set[int]]:
    """Return, for each text in order, the indices of words covered by a previously seen n-gram."""
    seen, removed = set(), []
    for doc_words in map(words, texts):
        removed.append(set())
        for start in range(len(doc_words) - window + 1):
            if (ngram := tuple(doc_words[start : start + window])) in seen:
                removed[-1].update(range(start, start + window))
            seen.add(ngram)
    return removed


def find_similar_lines(texts: list[str | None], threshold: Fraction) -> list[list[int]]:
    """Return, for each text in order, the indices of lines Jaccard-similar to any earlier line."""
    numerator, denominator = threshold.as_integer_ratio()
    seen, removed = set(), []
    for text in texts:
        removed.append([])
        for index, line in enumerate((text or "").split("\n")):
            word_set = frozenset(words(line))
            if word_set and any(
                len(word_set & prev) * denominator >= len(word_set | prev) * numerator
                for prev in seen
            ):
                removed[-1].append(index)
            seen.add(word_set)
    return removed


def simhash(text: str | None, length: int = 3) -> int:
    doc_words = words(lower_ascii(text))
    shingles = (
        [doc_words[n : n + length] for n in range(max(len(doc_words) - length + 1, 1))]
        if doc_words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cosine_similarity(a: list[float], b: list[float]) -> float:
    return math.sumprod(a, b) / math.hypot(*a) / math.hypot(*b)


def find_components(items: dict, is_linked: Callable) -> dict[int, tuple[int, int]]:
    """Map each id to its degree and the minimum id in its connected component."""
    neighbors = {
        a: [b for b in items if a != b and is_linked(items[a], items[b])] for a in items
    }
    component_ids = {}
    for start in sorted(items):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return {node: (len(neighbors[node]), component_ids[node]) for node in items}


def normalised_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple[set[int], list[str]]:
    """Return the indices of contaminated words and the ids of the matching benchmark items."""
    doc_words = normalised_words(text)
    hit_indices = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = normalised_words(item_text)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[n : n + size]) for n in range(len(item_words) - size + 1)
        }
        for start in range(len(doc_words) if item_words else 0):
            if tuple(doc_words[start : start + size]) in ngrams:
                hit_indices.update(range(start, start + size))
                matched_ids.add(item_id)
    return hit_indices, sorted(map(str, matched_ids - {None}))


def merge_bytes(pre_token: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in pre_token]
    while ranks.keys() & (pairs := [a + b for a, b in pairwise(parts)]):
        _, n = min((ranks[pair], n) for n, pair in enumerate(pairs) if pair in ranks)
        parts[n : n + 2] = [pairs[n]]
    return [ranks[part] for part in parts]


def tiktoken_encoder(
    ranks: dict[bytes, int], pattern: str
) -> Callable[[str], list[int]]:
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
