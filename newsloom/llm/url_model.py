"""Classify URLs as accepted or rejected using the likelihood ratio of two character-level language models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from newsloom.llm.columns import digest
from newsloom.llm.ftrl import sigmoid
from newsloom.llm.lookup import LookupTable
from newsloom.session import materialize

START, END = "\x02", "\x03"
UNSEEN_CHAR_PROBABILITY = 1 / 256
_CLASSES = ("accepted", "rejected")
# Log ratios are summed as fixed-point integers so the result does not depend on summation order.
_FIXED_POINT_SCALE = 10**9
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class MarkovModelPair:
    """Variable-order Markov models of accepted and rejected addresses, stored as two distributed tables.

    Character probabilities use Witten-Bell interpolation over contexts of 0 to ``order`` characters.
    Each class ignores contexts that occur fewer than ``min_context_count`` times in that class.
    """

    grams: LookupTable
    contexts: LookupTable
    order: int
    min_context_count: int

    @classmethod
    def of(
        cls, ngram_counts: DataFrame, order: int, min_context_count: int
    ) -> MarkovModelPair:
        """Build all orders from the ``accepted`` and ``rejected`` counts of the highest-order n-grams."""
        ngrams = (
            _explode_suffixes(ngram_counts, order)
            .groupBy("ending")
            .agg(*(F.sum(c).alias(c) for c in _CLASSES))
        )
        ngrams = LookupTable.of(ngrams)
        contexts = ngrams.rows.groupBy(_context("ending").alias("context")).agg(
            *(F.sum(c).alias(f"{c}_total") for c in _CLASSES),
            *(count_if(col(c) > 0).alias(f"{c}_kinds") for c in _CLASSES),
        )
        return cls(ngrams, LookupTable.of(contexts), order, min_context_count)

    def log_ratios(self, addresses: DataFrame) -> DataFrame:
        """Return the digest ``key`` and mean per-character ln(rejected / accepted) of each distinct ``address``."""
        ngrams = _explode_ngrams(
            addresses.select("address", digest("address").alias("key")), self.order
        )
        suffixes = _explode_suffixes(
            ngrams.select("gram").distinct(), self.order
        ).withColumn("context", _context("ending"))
        suffixes = self.grams.join(
            self.contexts.join(suffixes, "context"), "ending", how="left"
        )
        count_columns = [
            f"{c}{suffix}" for c in _CLASSES for suffix in ("", "_total", "_kinds")
        ]
        counts_by_ngram = suffixes.groupBy("gram").agg(
            sort_array(collect_list(struct("width", *count_columns))).alias("steps")
        )
        log_ratio = log(self._chance("rejected")) - log(self._chance("accepted"))
        ratio_lookup = LookupTable.of(
            counts_by_ngram.select(
                "gram",
                F.round(log_ratio * _FIXED_POINT_SCALE).cast("bigint").alias("units"),
            )
        )
        mean_log_ratio = F.sum("units") / count("*") / _FIXED_POINT_SCALE
        return (
            ratio_lookup.join(ngrams, "gram")
            .groupBy("key")
            .agg(mean_log_ratio.alias("log_ratio"))
        )

    def _chance(self, class_name: str) -> Column:
        def interpolate(lower_order_prob: Column, counts: Column) -> Column:
            total = counts[f"{class_name}_total"]
            n_types = counts[f"{class_name}_kinds"]
            interpolated = (
                coalesce(counts[class_name], lit(0)) + n_types * lower_order_prob
            ) / (total + n_types)
            return when(
                total >= max(self.min_context_count, 1), interpolated
            ).otherwise(lower_order_prob)

        return aggregate("steps", lit(UNSEEN_CHAR_PROBABILITY), interpolate)


@dataclass(frozen=True)
class UrlModel:
    """Two language models and the logistic calibration that maps their log ratio to a probability."""

    markov: MarkovModelPair
    slope: float
    intercept: float

    def score(self, df: DataFrame, address: Column) -> DataFrame:
        """Add ``log_ratio`` and the calibrated ``reject_chance`` of ``address``, treating null as empty."""
        address = coalesce(address, lit(""))
        distinct_addresses = materialize(df.select(address.alias("address")).distinct())

        def build_score_columns(match: Column) -> dict[str, Column]:
            log_ratio = coalesce(match["log_ratio"], lit(0.0))
            return {
                "log_ratio": log_ratio,
                "reject_chance": 1
                / (1 + exp(-self.slope * log_ratio - self.intercept)),
            }

        return LookupTable.of(self.markov.log_ratios(distinct_addresses)).attach(
            df, digest(address), build_score_columns
        )


def fit_url_model(
    examples: DataFrame,
    order: int = 4,
    min_context_count: int = 3,
    holdout_modulus: int = 5,
) -> UrlModel:
    """Train on the distinct ``(address, rejected)`` rows, ignoring rows that contain a null.

    Platt scaling is fitted on a holdout of about ``1 / holdout_modulus`` of the addresses, scored by
    models trained on the rest. The returned models are trained on all addresses. With no examples,
    every log ratio is 0 and every probability is 0.5.
    """
    distinct_examples = examples.select("address", "rejected").dropna().distinct()
    distinct_examples = materialize(
        distinct_examples.withColumn(
            "held_out", xxhash64("address") % holdout_modulus == 0
        )
    )
    counts = materialize(
        _explode_ngrams(distinct_examples, order)
        .groupBy("gram", "held_out")
        .agg(
            count_if(~col("rejected")).alias("accepted"),
            count_if("rejected").alias("rejected"),
        )
    )
    holdout = distinct_examples.filter("held_out")
    holdout_scores = MarkovModelPair.of(
        counts.filter("NOT held_out"), order, min_context_count
    ).log_ratios(holdout)
    labelled_scores = holdout.select(digest("address").alias("key"), "rejected").join(
        holdout_scores, "key"
    )
    # Per-character log ratios lie within a few hundred nats, which bounds the size of the collected histogram.
    histogram = (
        labelled_scores.groupBy(F.round("log_ratio", 2), "rejected").count().collect()
    )
    platt_params = fit_platt_scaling(
        *np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    return UrlModel(MarkovModelPair.of(counts, order, min_context_count), *platt_params)


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression of smoothed ``labels`` on ``scores`` and return its slope and intercept."""
    n_positive = counts @ labels
    n_negative = counts @ (1 - labels)
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([scores, np.ones(len(scores))])

    def log_loss(params: np.ndarray) -> float:
        margins = design_matrix @ params
        return counts @ (np.logaddexp(0, margins) - targets * margins)

    params = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ params)
        hessian = (
            design_matrix.T * (counts * probs * (1 - probs))
        ) @ design_matrix + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (counts * (probs - targets)))
        params = min(
            (params - step / 2**halvings for halvings in range(20)), key=log_loss
        )
    return float(params[0]), float(params[1])


def _explode_ngrams(df: DataFrame, order: int) -> DataFrame:
    """Explode ``address`` into one n-gram per character and end marker, each with ``order`` characters of context."""
    other_columns = [name for name in df.columns if name != "address"]
    padded = df.select(
        *other_columns,
        split(concat(lit(START * order), "address", lit(END)), "").alias("chars"),
    )
    exploded = padded.withColumn(
        "at", explode(sequence(lit(0), size("chars") - order - 1))
    )
    ngram = concat(*(col("chars")[col("at") + offset] for offset in range(order + 1)))
    return exploded.select(*other_columns, coalesce(ngram, lit("")).alias("gram"))


def _explode_suffixes(df: DataFrame, order: int) -> DataFrame:
    exploded = df.withColumn("width", explode(sequence(lit(1), lit(order + 1))))
    return exploded.withColumn("ending", right("gram", "width"))


def _context(suffix_column: str) -> Column:
    return left(suffix_column, length(suffix_column) - 1)
