"""Three recommenders that select unrated articles for each user without a user-article cross join."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, greatest, lit, sqrt

from newsloom.functions.matrices import to_dense_matrix, squared_norms
from newsloom.operators.factorization import RatingModel
from newsloom.operators.neighbours import nearest_except
from newsloom.operators.partitioning import repeat_rows, salted_join
from newsloom.operators.points import compute_mean_vectors
from newsloom.operators.ranking import add_row_number, top_n_per_group
from newsloom.operators.ratings import LIKED, stated_preferences
from newsloom.session import materialize

N_RECOMMENDATIONS = 10
_EXCLUSION_COLUMNS = ["user_id AS query_id", "article_id AS id"]


def recommend_by_predicted_rating(
    model: RatingModel, ratings: DataFrame, n: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Return ``(user_id, rank, article_id, score)`` for each user's highest-scoring unrated articles.

    An extra dimension gives all article vectors the same norm (Bachrach et al., 2014), which reduces
    maximum inner product search to nearest-neighbour search.
    """

    @arrow_udf("double")
    def squared_norm(vectors: pa.Array) -> pa.Array:
        return pa.array(squared_norms(to_dense_matrix(vectors)))

    sq_norm = squared_norm("factors")
    factors_expr = "CAST(factors AS array<double>)"
    articles = model.articles.withColumn(
        "squared_length", sq_norm + expr("bias * bias")
    )
    max_sq_norm = articles.agg(F.max("squared_length")).first()[0] or 0.0
    padding = sqrt(greatest(max_sq_norm - col("squared_length"), lit(0.0)))
    candidates = articles.withColumn("padding", padding).selectExpr(
        "article_id AS id", f"concat({factors_expr}, array(bias, padding)) AS features"
    )
    queries = model.users.selectExpr(
        "user_id AS id", f"concat({factors_expr}, array(1D, 0D)) AS features"
    )
    nearest = nearest_except(
        queries,
        candidates,
        _aggregate_rated_pairs(ratings).selectExpr(_EXCLUSION_COLUMNS),
        n,
    )

    # Recover the inner product from the distance: u . v = (|u|^2 + |v|^2 - |u - v|^2) / 2.
    user_term = col("bias") + (sq_norm + 1) / 2
    users = model.users.select(col("user_id").alias("id"), user_term.alias("own_part"))
    score = model.mean + max_sq_norm / 2 + expr("own_part - distance * distance / 2")
    scored = nearest.join(users, "id").select(
        "id", "neighbour_id", score.alias("score")
    )
    ranked = top_n_per_group(scored, ["id"], [desc("score"), "neighbour_id"], n)
    return ranked.selectExpr(
        "id AS user_id", "rank", "neighbour_id AS article_id", "score"
    )


def recommend_by_reading_history(
    ratings: DataFrame, points: DataFrame, n: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Return ``(user_id, rank, article_id, distance)`` for the unrated articles nearest each user's profile.

    A user's profile is the mean feature vector of the distinct articles they liked.
    """
    rated = _aggregate_rated_pairs(ratings)
    liked = salted_join(rated.filter("n_likes > 0"), points, "article_id", "user_id")
    user_profiles = compute_mean_vectors(liked, "user_id").withColumnRenamed(
        "user_id", "id"
    )
    candidates = points.withColumnRenamed("article_id", "id")
    nearest = nearest_except(
        user_profiles, candidates, rated.selectExpr(_EXCLUSION_COLUMNS), n
    )
    return nearest.selectExpr(
        "id AS user_id", "rank", "neighbour_id AS article_id", "distance"
    )


def recommend_by_stated_preference(
    readers: DataFrame,
    articles: DataFrame,
    ratings: DataFrame,
    n: int = N_RECOMMENDATIONS,
) -> DataFrame:
    """Return ``(user_id, rank, article_id, category, n_likes)`` for the most-liked unrated articles.

    Each category is ranked once. If a user rated r articles in a preferred category, its top n unrated
    ones are among the first n + r, so the work scales with users plus ratings and the result is exact.
    """
    rated = _aggregate_rated_pairs(ratings)
    likes = rated.groupBy("article_id").agg(F.sum("n_likes").alias("n_likes"))
    popularity = articles.filter("category IS NOT NULL").join(
        likes, "article_id", "left"
    )
    popularity = popularity.selectExpr(
        "article_id", "category", "coalesce(n_likes, 0) AS n_likes"
    )
    popularity_order = [desc("n_likes"), "article_id"]
    popularity = add_row_number(popularity, ["category", *popularity_order], "place")

    category_ranges = popularity.groupBy("category").agg(
        expr("min(place) AS top"), expr("count(*) AS size")
    )
    rated_with_category = salted_join(
        rated, popularity.select("article_id", "category"), "article_id", "user_id"
    )
    user_ranges = salted_join(
        stated_preferences(readers), category_ranges, "category", "user_id"
    )
    user_ranges = user_ranges.join(
        rated_with_category.groupBy("user_id", "category").count(),
        ["user_id", "category"],
        "left",
    )
    user_ranges = user_ranges.selectExpr(
        "user_id", "top", f"least(size, {n} + coalesce(count, 0)) AS depth"
    )
    positions = repeat_rows(user_ranges, "depth", "step").selectExpr(
        "user_id", "top + step - 1 AS place"
    )
    candidates = salted_join(materialize(positions), popularity, "place", "user_id")
    unrated = candidates.join(rated, ["user_id", "article_id"], "left_anti")
    ranked = top_n_per_group(unrated, ["user_id"], popularity_order, n)
    return ranked.select("user_id", "rank", "article_id", "category", "n_likes")


def _aggregate_rated_pairs(ratings: DataFrame) -> DataFrame:
    pairs = ratings.groupBy("user_id", "article_id")
    return materialize(pairs.agg(expr(f"count_if(rating >= {LIKED}) AS n_likes")))
