"""Split text into pre-tokens at exactly the same boundaries as tiktoken.

Libraries classify letters and digits differently because they use different Unicode versions.
`regex` uses a newer version than the one tiktoken and Arrow share. Characters that only `regex`
classifies as letters or digits are therefore treated as symbols, to match the other two.
"""

import re
import sys
from collections.abc import Callable, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillbook.llm.arrays import list_array

# The pattern the rank files were built with: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BatchSplitter = Callable[[Sequence[bytes]], pa.ListArray]

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_PLACEHOLDER_SYMBOL = "\N{REPLACEMENT CHARACTER}"


@cache
def unsupported_unicode_pattern() -> re.Pattern:
    """Return a pattern matching letters and digits that are missing from Arrow's Unicode version."""
    alphanumeric = pa.array(regex.findall(r"[\p{L}\p{N}]", _all_unicode_characters()))
    is_supported = pc.or_(
        pc.utf8_is_alpha(alphanumeric), pc.utf8_is_numeric(alphanumeric)
    )
    unsupported = np.array(
        [ord(c) for c in alphanumeric.filter(pc.invert(is_supported)).to_pylist()]
    )
    if not len(unsupported):
        return re.compile("(?!)")
    runs = np.split(unsupported, np.flatnonzero(np.diff(unsupported) > 1) + 1)
    ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    # A single broad range rejects most characters before the many narrow ranges are checked.
    return re.compile(f"[{chr(unsupported[0])}-{chr(unsupported[-1])}](?<=[{ranges}])")


def make_splitter(
    pattern: str, symbol_pattern: re.Pattern
) -> Callable[[str], list[str]]:
    """Build a function that finds all `pattern` matches, treating `symbol_pattern` matches as symbols."""
    compiled = regex.compile(pattern)

    def split(text: str) -> list[str]:
        if text.isascii() or not symbol_pattern.search(text):
            return compiled.findall(text, concurrent=False)
        matches = compiled.finditer(
            symbol_pattern.sub(_PLACEHOLDER_SYMBOL, text), concurrent=False
        )
        return [text[match.start() : match.end()] for match in matches]

    return split


def make_batch_splitter(pattern: str) -> BatchSplitter:
    """Build a function that splits each text in a batch into pre-tokens, both as bytes.

    `SPLIT_PATTERN` needs only character classes, so it is vectorised over the whole batch.
    """
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_class, _character_classes())
    split = make_splitter(pattern, unsupported_unicode_pattern())

    def split_bytes(text: bytes) -> list[bytes]:
        matches = split(text.decode(errors="surrogateescape"))
        return [match.encode(errors="surrogateescape") for match in matches]

    return lambda texts: pa.array(map(split_bytes, texts), pa.list_(pa.binary()))


def _all_unicode_characters() -> str:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    return code_points.decode("utf-32-le", errors="surrogatepass")


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table classifying each code point as letter, number, whitespace or other."""
    characters = unsupported_unicode_pattern().sub(
        _PLACEHOLDER_SYMBOL, _all_unicode_characters()
    )
    classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes


def _split_by_class(classes: np.ndarray, texts: Sequence[bytes]) -> pa.ListArray:
    """Return the `SPLIT_PATTERN` matches in each text, treating invalid UTF-8 bytes as symbols."""
    decoded = [text.decode(errors="surrogateescape") for text in texts]
    code_points = np.frombuffer(
        "".join(decoded).encode("utf-32-le", "surrogatepass"), "<u4"
    )
    text_offsets = np.cumsum([0, *map(len, decoded)])
    boundaries = _pre_token_boundaries(code_points, classes[code_points], text_offsets)
    buffers = [
        None,
        pa.py_buffer(_byte_offsets(code_points)[boundaries]),
        pa.py_buffer(b"".join(texts)),
    ]
    pre_tokens = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
    return list_array(pre_tokens, np.diff(np.searchsorted(boundaries, text_offsets)))


def _pre_token_boundaries(
    code_points: np.ndarray, char_classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the character offsets of the pre-token boundaries in the concatenated texts."""
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_token_boundary = is_text_boundary.copy()
    is_token_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run unless it ends the text. If that character
    # is a space, attach it to the next pre-token.
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_token_boundary[:-2] |= is_last_space
    is_token_boundary[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_token_boundary[:-1])
    remaining_chars = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")] - apostrophes
    )
    for suffix in _CONTRACTIONS:
        match_starts = apostrophes[remaining_chars > len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            match_starts = match_starts[
                code_points[match_starts + offset] == ord(letter)
            ]
        (
            is_token_boundary[match_starts + 1],
            is_token_boundary[match_starts + 1 + len(suffix)],
        ) = (False, True)
    return np.flatnonzero(is_token_boundary)


def _byte_offsets(code_points: np.ndarray) -> np.ndarray:
    """Return each character's UTF-8 offset plus the end offset. A surrogate escape is one byte."""
    is_multibyte = (code_points > 0x7F) & (
        (code_points < 0xDC80) | (code_points > 0xDCFF)
    )
    multibyte_chars = code_points[is_multibyte]
    widths = np.ones(len(code_points) + 1, np.int32)
    widths[0], widths[1:][is_multibyte] = 0, 2 + (multibyte_chars > 0x7FF) + (
        multibyte_chars > 0xFFFF
    )
    return np.cumsum(widths, dtype=np.int32, out=widths)
