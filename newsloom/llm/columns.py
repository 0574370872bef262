"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    struct,
    transform,
    unhex,
    xxhash64,
)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a document's join key. Keys sort by id (nulls last), then by text hash."""
    return struct(
        col(id_column).isNull().alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("version"),
    )


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python UDFs by replacing null with '' and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def digest(text: Column | str) -> Column:
    """Return the 16-byte MD5 digest of the text, for use as a fixed-size shuffle key."""
    return unhex(md5(text))


def bind_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for every array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name
