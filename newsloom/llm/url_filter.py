"""URL filtering: allow or block pages by rule, falling back to a trained model when no rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

from newsloom.llm.url_model import UrlModel, fit_url_model

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Assigns ``verdict`` to URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url_column: str = "url",
    model: UrlModel | None = None,
    reject_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``reject_chance`` to every page.

    The longest matching rule takes precedence, with ties going to the block rule. Unmatched pages are
    blocked if the model's rejection probability for their host and path exceeds ``reject_threshold``.
    If no ``model`` is given, one is trained on the pages that match a rule. A null URL, or one without
    '://', gets an empty host and path and is scored by the model like any other.
    """
    labelled_pages = apply_rules(pages, rules, url_column)
    address = concat("host", "path")
    if model is None:
        model = fit_url_model(
            labelled_pages.select(
                address.alias("address"), (col("verdict") == BLOCK).alias("rejected")
            )
        )
    model_verdict = when(col("reject_chance") > reject_threshold, BLOCK).otherwise(
        ALLOW
    )
    return model.score(labelled_pages, address).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the best matching ``rule`` and its ``verdict`` (both null if none matches)."""
    url = coalesce(url_column, lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    rule_expr = verdict_expr = when(lit(False), "")
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        is_match = rule.fits(col("host"), col("path"))
        rule_expr = rule_expr.when(is_match, rule.name)
        verdict_expr = verdict_expr.when(is_match, rule.verdict)
    return parsed.withColumns({"rule": rule_expr, "verdict": verdict_expr})
