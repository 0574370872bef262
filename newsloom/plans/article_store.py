"""The article store: one row per link, kept current by upserting feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsloom.operators.feed import line_records
from newsloom.operators.ranking import latest_per_key
from newsloom.sources.batch_table import BatchTable
from newsloom.sources.folder import JobFolder

_VALUE_STRUCT = "struct(headline, category, short_description, authors, date)"


class ArticleStore:
    """Articles keyed by link. ``outcome`` records the result of the last merge that wrote the row."""

    SCHEMA = (
        "link string, headline string, category string, short_description string,"
        " authors string, date date, outcome string"
    )

    def __init__(self, folder: JobFolder):
        self.table = BatchTable(folder.child("articles"), self.SCHEMA, keys=["link"])

    def start_from(self, articles: DataFrame) -> None:
        """Initialize the store with the latest article per link; an existing store is left unchanged."""
        latest = latest_per_key(articles.filter("link != ''"), ["link"], "article_id")
        self.table.write(latest.selectExpr("*", "'unchanged' AS outcome"), batch=0)

    def merge(self, lines: DataFrame) -> None:
        """Upsert the latest record for each link, writing only new or changed rows.

        The merge is atomic, so it is safe to retry after an interruption.
        """
        incoming = latest_per_key(
            line_records(lines).filter("link != ''"), ["link"], "line_id"
        )
        joined = incoming.join(
            self.read().selectExpr("link", f"{_VALUE_STRUCT} stored"), "link", "left"
        )
        changes = joined.filter(f"NOT stored <=> {_VALUE_STRUCT}").selectExpr(
            "*", "if(stored IS NULL, 'inserted', 'updated') AS outcome"
        )
        self.table.write(changes, batch=max(self.table.batches(), default=-1) + 1)

    def read(self) -> DataFrame:
        return self.table.read()
