"""Column expressions for parsing interest keywords and the recommendation marker in chat messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_get,
    coalesce,
    col,
    contains,
    expr,
    lit,
    regexp_replace,
    split,
    split_part,
    substring_index,
    transform,
    when,
)

from newsloom.functions.text import WHITE_SPACE

# Keywords that indicate a user interest. Profiles list them in this order.
INTEREST_KEYWORDS = """
    technology tech ai software gadgets
    business finance economy stocks market
    health medical fitness wellness nutrition
    sports football basketball tennis olympics
    entertainment movies music celebrity art
    science research space climate biology
""".split()

# In assistant replies, this marker precedes the comma-separated categories to show news cards for.
RECOMMENDATION_MARKER = "[NEWS_RECOMMENDATIONS]"


def _keyword_array() -> Column:
    return split(lit(" ".join(INTEREST_KEYWORDS)), " ")


def keyword_mask(lowercase_text: str) -> Column:
    """Return a bitmask of the keywords that occur as substrings of lowercase text, or null for null input."""
    bit_exprs = (
        f"int(contains({lowercase_text}, '{keyword}')) * {1 << i}"
        for i, keyword in enumerate(INTEREST_KEYWORDS)
    )
    return expr(" + ".join(bit_exprs))


def decode_keyword_mask(mask: Column | str) -> Column:
    """Return the keywords whose bits are set, in ``INTEREST_KEYWORDS`` order."""
    return F.filter(_keyword_array(), lambda _, i: bit_get(mask, i) == 1)


def keyword_position(keyword_col: str) -> Column:
    return array_position(_keyword_array(), col(keyword_col))


def has_marker(content: str) -> Column:
    return coalesce(contains(content, lit(RECOMMENDATION_MARKER)), lit(False))


def shown_text(content: str) -> Column:
    """Return the user-visible part of a reply, which is everything before the first marker."""
    return substring_index(content, RECOMMENDATION_MARKER, 1)


def requested_categories(content: str) -> Column:
    """Parse and trim the comma-separated categories between the first marker and the second, if any."""
    categories = split(split_part(content, lit(RECOMMENDATION_MARKER), lit(2)), ",")
    trim_pattern = rf"^[{WHITE_SPACE}]++|(?<![{WHITE_SPACE}])[{WHITE_SPACE}]++\z"
    trimmed = transform(
        categories, lambda category: regexp_replace(category, trim_pattern, "")
    )
    return when(has_marker(content), trimmed).otherwise(array())
