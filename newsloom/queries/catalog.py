"""Lookup of the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsloom.queries import (
    chat,
    classification,
    clusters,
    corpus,
    features,
    ratings,
    streams,
)

QUERY_MODULES = (corpus, features, clusters, classification, ratings, chat, streams)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
