import random
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_df, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    documents,
    make_documents,
    get_physical_plan,
)
from tillbook.llm import bpe
from tillbook.llm.perfect_hash import build_perfect_hash
from tillbook.llm.pre_tokens import (
    make_batch_splitter,
    unsupported_unicode_pattern,
    make_splitter,
)
from tillbook.llm.queries import VOCABULARY_FILE

pytestmark = pytest.mark.usefixtures("spark")

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}

# Synthetic text fragments, some of which are invalid UTF-8.
FRAGMENTS = [
    *(
        character.encode()
        for character in "'' stmdlS1½!é語😀  \n\t\x1c\x85\xa0\u3000\u088f"
    ),
    *(b"'s", b"'re", b"'ve", b"'ll", b"\xff", b"\xc3", b"\xa9", b"\xed\xb2\x80"),
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(VOCABULARY_FILE)


def test_perfect_hash_is_minimal_and_contains_exactly_its_keys(ranks):
    for entries in (ranks, {b"": 0}):
        table = build_perfect_hash(entries)
        assert sorted(table.keys) == sorted(entries)
        assert all(table.get(key) == value for key, value in entries.items())
        assert all(table.get(key + b"\xff?") is None for key in entries)


@settings(max_examples=300)
@given(
    st.text("ab", min_size=1, max_size=30),
    st.lists(st.text("ab", min_size=2), unique=True),
)
def test_heap_merge_matches_brute_force(text, merged_tokens):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(merged_tokens)
    }
    assert bpe.merge_bytes(text.encode(), ranks) == brute_force.merge_bytes(
        text.encode(), ranks
    )


@pytest.mark.parametrize("file_name", [VOCABULARY_FILE, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(file_name):
    ranks = bpe.read_ranks(file_name)
    rng = random.Random(0)
    alphabet = "".join(filter(None, EDGE_CASE_TEXTS)) + "'s't'LL 0½²٣,.!_-   \n\n"
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "<|endoftext|> isn't special, and we'll see 12345 times",
        *("".join(rng.choices(alphabet, k=60)) for _ in range(300)),
        "".join(rng.choices("abc", k=30_000)),
        " " * 5000 + "the end of a long text. " * 20_000,
    ]
    reference_encode = brute_force.tiktoken_encoder(ranks, bpe.SPLIT_PATTERN)
    rows = bpe.decode(bpe.encode(make_documents(texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == reference_encode(row.text or "")
        assert row.decoded == (row.text or "").encode()


@pytest.mark.parametrize("character_class", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(character_class):
    text = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF
    )
    expected = bytes(
        brute_force.tiktoken_encoder(BYTE_RANKS, character_class)(text)
    ).decode()
    assert not set(
        make_splitter(character_class, unsupported_unicode_pattern())(text)
    ) ^ set(expected)


def assert_split_matches_regex(texts):
    split_by_class, split_by_regex = map(
        make_batch_splitter, [bpe.SPLIT_PATTERN, f"(?:{bpe.SPLIT_PATTERN})"]
    )
    assert split_by_class(texts).equals(split_by_regex(texts))


@settings(max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(b"".join), max_size=6
    )
)
def test_character_class_splitter_matches_regex_splitter(texts):
    assert_split_matches_regex(texts)


def test_character_class_splitter_handles_all_code_points_and_text_boundaries():
    characters = [
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF
    ]
    assert_split_matches_regex(
        ["".join(characters).encode(), "!".join(characters).encode()]
    )
    assert_split_matches_regex(
        [b"we'", b"ll", b"we'l", b"l ", b"", b"a  ", b" a", b"'"]
    )


def test_custom_split_pattern_matches_tiktoken(ranks):
    pattern = r"\p{L}+|\p{N}{1,3}|\s+"
    texts = ["we'll see 12345 cafés", "", "?"]
    reference_encode = brute_force.tiktoken_encoder(ranks, pattern)
    encoded = dict(
        collect_rows(
            bpe.encode(make_documents(texts), ranks, pattern), "text", "token_ids"
        )
    )
    assert encoded == {text: reference_encode(text) for text in texts}


def test_recent_unicode_characters_split_like_tiktoken():
    # These merges happen only inside a pre-token, so the ids show where each text was split.
    pairs = [bytes([first, byte]) for first in b"a1!" for byte in range(256)]
    ranks = BYTE_RANKS | {pair: 256 + rank for rank, pair in enumerate(pairs)}
    recent_chars = "\u088f\u1c89\ua7ce\U00010d40\U00011de0\U000323b0"
    texts = [f"a{c}1{c}!{c} {c}'s é{c}{c}" for c in recent_chars]
    reference_encode = brute_force.tiktoken_encoder(ranks, bpe.SPLIT_PATTERN)
    encoded = dict(
        collect_rows(bpe.encode(make_documents(texts), ranks), "text", "token_ids")
    )
    assert encoded == {text: reference_encode(text) for text in texts}


def test_exact_vocabulary_match_needs_no_merge_path():
    encoded = bpe.encode(make_documents(["xyz", "xyzz"]), BYTE_RANKS | {b"xyz": 300})
    assert collect_rows(encoded, "token_ids") == [(list(b"xyzz"),), ([300],)]


def test_invalid_utf8_round_trips(ranks):
    # Synthetic input that is intentionally invalid UTF-8.
    corrupted = b"caf\xe9 \xff\xfe"
    input_df = make_df([(corrupted,)], "text binary").select(
        F.col("text").cast("string")
    )
    assert collect_rows(bpe.decode(bpe.encode(input_df, ranks), ranks), "decoded") == [
        (corrupted,)
    ]


def test_null_and_unknown_ids_decode_to_null():
    id_lists = [[97, 300], [], None, [97, None], [-1], [299], [301]]
    input_df = make_df(list(enumerate(id_lists)), "n int, token_ids array<int>")
    decoded = collect_rows(
        bpe.decode(input_df, BYTE_RANKS | {b"xyz": 300}), "n", "decoded"
    )
    assert [value for _, value in decoded] == [b"axyz", b"", *[None] * 5]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents(), {b"a": 0})


def test_handles_empty_input_and_column_conflicts_and_encodes_once():
    assert bpe.decode(bpe.encode(documents(), BYTE_RANKS), BYTE_RANKS).isEmpty()
    input_df = documents((None, "a"), (1, "b"), (1, "b"))
    assert_preserves_extra_columns(lambda df: bpe.encode(df, BYTE_RANKS), input_df)
    assert_preserves_extra_columns(lambda df: bpe.round_trip(df, BYTE_RANKS), input_df)
    assert (
        get_physical_plan(
            bpe.decode(bpe.encode(input_df, BYTE_RANKS), BYTE_RANKS)
        ).count("token_ids(")
        == 1
    )
