"""Synthetic text data for the tests."""

import random

from pyspark.sql.functions import lit

SYLLABLES = "ba do fi gu ka le mo nu pa ré si tö vu wa xe zo".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "It's  they'll\u00a0go\u2003on\x1c \x85 \n\n  indented\tline \r\n",
    "ΟΔΥΣΣΕΥΣ İstanbul cafe\u0301 \u0301a ǅ 12345 ½ 日本語のテキスト 👩‍👩‍👧 \x00 \U00011de0\u088fa",
    "before<|endoftext|> after <|startoftext|><|endoftext|><|ENDOFTEXT|> <|endoftext",
]
# Names that operators use for their internal temporary columns.
CLASHING_COLUMN_NAMES = (
    "doc",
    "key",
    "_key",
    "_FOUND",
    "_salt",
    "row",
    "digest",
    "line",
    "words",
    "size",
    "a.b",
)


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def random_text(rng: random.Random, n: int) -> str:
    return " ".join(words(rng, n))


def apply_random_edits(
    rng: random.Random, items: list, n_edits: int, item_factory
) -> list:
    """Return a copy of ``items`` with random insertions, deletions and substitutions.

    New items are created by calling ``item_factory()``.
    """
    items = list(items)
    for _ in range(n_edits):
        position = rng.randint(0, len(items))
        n_removed, n_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[position : position + n_removed] = [item_factory()] * n_added
    return items


def with_clashing_columns(df):
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMN_NAMES})


def assert_clashing_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CLASHING_COLUMN_NAMES
    )
