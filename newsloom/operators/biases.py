"""Baseline predictors for the rating model: the global mean plus user and article biases."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    count,
    element_at,
    expr,
    get,
    isnan,
    lit,
    transform,
    when,
)

from newsloom.functions.vectors import constant_array
from newsloom.operators import partitioning
from newsloom.operators.ratings import clip
from newsloom.operators.sampling import SEED, assign_folds
from newsloom.session import cached, materialize

N_ITERATIONS = 10
# Each bias is shrunk toward zero as if the user or article had this many extra ratings with zero residual.
REGULARIZATION = {"article_id": 10, "user_id": 15}
ALL_RATINGS = ("true",)


@dataclass(frozen=True)
class BiasModel:
    """One or more fits: a global mean per fit, and a ``bias`` array indexed by fit for each user and article.

    The mean is NaN for a fit with no training ratings.
    """

    means: list[float]
    users: DataFrame
    articles: DataFrame

    def attach(self, ratings: DataFrame) -> DataFrame:
        """Add ``baselines``, the mean plus both biases for each fit. Extra bias table columns are joined too."""
        for key, table in (("user_id", self.users), ("article_id", self.articles)):
            bias_lookup = table.drop("n_ratings").withColumnRenamed(
                "bias", f"_{key}_bias"
            )
            ratings = partitioning.salted_join(ratings, bias_lookup, key, "rating_id")
        baselines = transform(
            constant_array(self.means),
            lambda mean, fit_index: mean
            + get("_user_id_bias", fit_index)
            + get("_article_id_bias", fit_index),
        )
        return ratings.withColumn("baselines", baselines).drop(
            "_user_id_bias", "_article_id_bias"
        )

    def listing(self) -> DataFrame:
        """Return the biases of the first fit, with one row per user and one per article."""
        users, articles = (
            table.selectExpr(
                f"'{kind}' AS kind",
                f"{kind}_id AS entity_id",
                "n_ratings",
                "bias[0] AS bias",
            )
            for kind, table in (("user", self.users), ("article", self.articles))
        )
        return users.union(articles).withColumn("global_mean", lit(self.means[0]))


def training_fold_filters(n_folds: int) -> list[str]:
    """Return the SQL predicate that selects the training ratings for each fold."""
    return [f"fold != {fold}" for fold in range(1, n_folds + 1)]


def fit_biases(
    ratings: DataFrame, train_filters: Sequence[str] = ALL_RATINGS
) -> BiasModel:
    """Fit article and user biases by alternating updates (Koren, 2010), with one fit per training filter.

    Each filter is a SQL predicate that selects a fit's training ratings. All fits are computed together,
    so cross-validation needs no more passes over the data than a single fit. A user or article with no
    training ratings in a fit gets a bias of 0 for that fit.
    """
    with cached(
        partitioning.repartition_by_keys(ratings, "rating_id")
    ) as cached_ratings:
        *means, n_users, n_articles = cached_ratings.selectExpr(
            *(
                f"coalesce(avg(if({train_filter}, rating, NULL)), double('NaN'))"
                for train_filter in train_filters
            ),
            "approx_count_distinct(user_id)",
            "approx_count_distinct(article_id)",
        ).first()
        with (
            _bias_joiner(cached_ratings, "user_id", n_users) as with_user_bias,
            _bias_joiner(cached_ratings, "article_id", n_articles) as with_article_bias,
        ):
            ratings_with_bias = cached_ratings.withColumn(
                "bias", array_repeat(lit(0.0), len(train_filters))
            )
            for _ in range(N_ITERATIONS):
                article_biases = _solve_biases(
                    ratings_with_bias, "article_id", train_filters, means
                )
                user_biases = _solve_biases(
                    with_article_bias(article_biases), "user_id", train_filters, means
                )
                ratings_with_bias = with_user_bias(user_biases)
    return BiasModel(means, user_biases, article_biases)


def cross_validate_biases(
    ratings: DataFrame, n_folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Add ``fold`` and the out-of-fold prediction ``predicted``, which is null if the other folds are empty."""
    ratings_with_folds = assign_folds(materialize(ratings), "rating_id", n_folds, seed)
    scored = fit_biases(ratings_with_folds, training_fold_filters(n_folds)).attach(
        ratings_with_folds
    )
    baseline = element_at("baselines", col("fold"))
    return scored.select(
        *ratings_with_folds.columns,
        when(~isnan(baseline), clip(baseline)).alias("predicted"),
    )


def _solve_biases(
    ratings_with_bias: DataFrame,
    key: str,
    train_filters: Sequence[str],
    means: list[float],
) -> DataFrame:
    """Compute the biases per ``key``, holding the other entity's ``bias`` column fixed."""

    def build_bias_expr(fit_index: int) -> Column:
        residual = f"if({train_filters[fit_index]}, rating - double('{means[fit_index]}') - bias[{fit_index}], 0)"
        return expr(
            f"sum({residual}) / (count_if({train_filters[fit_index]}) + {REGULARIZATION[key]})"
        )

    biases = array(*map(build_bias_expr, range(len(train_filters)))).alias("bias")
    return materialize(
        ratings_with_bias.groupBy(key).agg(count("*").alias("n_ratings"), biases)
    )


@contextmanager
def _bias_joiner(
    ratings: DataFrame, key: str, n_keys: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins user or article biases to the ratings without reshuffling the ratings.

    Small bias tables are broadcast. Otherwise, the ratings are partitioned by salted key once and cached.
    """
    if n_keys <= partitioning.MAX_BROADCAST_ROWS:
        yield lambda biases: ratings.join(broadcast(biases), key)
        return
    hot_keys = partitioning.find_hot_keys(ratings, key)
    salted_key = [key, partitioning.SALT]
    salted = partitioning.salt_facts(ratings, key, "rating_id", hot_keys)
    with cached(
        partitioning.repartition_by_keys(salted, *salted_key).sortWithinPartitions(
            salted_key
        )
    ) as partitioned_ratings:
        yield lambda biases: partitioned_ratings.join(
            partitioning.salt_lookup(biases, key, hot_keys), salted_key
        )
