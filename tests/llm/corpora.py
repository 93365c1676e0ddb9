"""Build small test corpora. All words and documents are synthetic."""

import random
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc variant given_0 spans cut found lines removed originals member least leader node place "
    "size number host path day decision id key count token vector Label metadata"
).split()

# Edge cases for word, line and character boundaries.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "one",
    "One Two",
    "  padded   on\tboth sides \n",
    "\0 \x1c \x7f \x85 no\N{NO-BREAK SPACE}break \N{LINE SEPARATOR}",
    "ÉCOLE École İstanbul ß \N{HOT PEPPER}\N{HOT PEPPER} 漢字 e\N{COMBINING GRAVE ACCENT}",
]


def documents(*rows) -> DataFrame:
    """Build a documents DataFrame with three partitions from (id, text) tuples."""
    return make_df(rows, "doc_id bigint, text string").repartition(3)


def make_documents(texts) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its id."""
    return documents(*enumerate(texts))


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, vocabulary: int = 5000
) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        new_words = random_text(rng, rng.randrange(2), vocabulary).split()
        words[index : index + rng.randrange(2)] = new_words
    return " ".join(words)


def assert_preserves_extra_columns(
    operator: Callable[[DataFrame], DataFrame], input_df: DataFrame
):
    """Assert that extra columns pass through without affecting the result, despite name conflicts."""
    extra_columns = [
        name
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in input_df.columns
    ]
    result = operator(
        input_df.withColumns({name: F.lit(name) for name in extra_columns})
    )
    assert set(result.select(extra_columns).collect()) == {tuple(extra_columns)}
    baseline = operator(input_df)
    assert sorted(map(repr, result.drop(*extra_columns).collect())) == sorted(
        map(repr, baseline.collect())
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
