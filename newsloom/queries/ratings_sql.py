"""DuckDB reference SQL for the rating queries that have exact results."""

from newsloom.queries import common_sql as common

VALIDATE_RATINGS = """
SELECT rating_id, user_id, article_id, rating,
       CASE WHEN user_id IS NULL OR article_id IS NULL OR rating IS NULL THEN 'missing_field'
            WHEN rating < 1 OR rating > 5 THEN 'out_of_scale' ELSE 'ok' END AS status,
       count(*) AS n_deliveries
FROM ratings GROUP BY ALL"""

RATING_DISTRIBUTION = f"""
WITH {common.VALID_RATINGS_CTE}
SELECT rating, count(*) AS n_ratings, count(*) / (SELECT count(*) FROM valid) AS share
FROM valid GROUP BY rating"""

AVERAGE_RATING_BY_CATEGORY = f"""
WITH {common.VALID_RATINGS_CTE}
SELECT category, row_number() OVER (ORDER BY avg(rating) DESC, category)::INT AS rank,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM valid JOIN articles USING (article_id) WHERE category IS NOT NULL
GROUP BY category QUALIFY rank <= 10"""

PREFERENCE_RULE_RATINGS = f"""
WITH {common.VALID_RATINGS_CTE}
SELECT rating_id, user_id, article_id, rating,
       coalesce(list_contains(preferred_categories, category), false) AS is_preferred,
       if(is_preferred, 4, 2) AS predicted, rating - predicted AS residual
FROM valid LEFT JOIN articles USING (article_id) LEFT JOIN readers USING (user_id)"""

PREFERENCE_ERROR_BY_READER = f"""
SELECT user_id, count(*) AS n_ratings, count(*) FILTER (is_preferred) AS n_preferred,
       sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae
FROM ({PREFERENCE_RULE_RATINGS}) GROUP BY user_id"""

_BIAS_ITERATIONS_CTE = ",".join(
    f"""
articles_{iteration} AS MATERIALIZED (
    SELECT article_id, count(*) AS n, sum(deviation - bias) / (count(*) + 10) AS bias
    FROM centred JOIN users_{iteration - 1} USING (user_id) GROUP BY article_id),
users_{iteration} AS MATERIALIZED (
    SELECT user_id, count(*) AS n, sum(deviation - bias) / (count(*) + 15) AS bias
    FROM centred JOIN articles_{iteration} USING (article_id) GROUP BY user_id)"""
    for iteration in range(1, 11)
)

RATING_BIASES = f"""
WITH {common.VALID_RATINGS_CTE},
centred AS (SELECT *, rating - avg(rating) OVER () AS deviation FROM valid),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM valid),
{_BIAS_ITERATIONS_CTE}
SELECT *, (SELECT avg(rating) FROM valid) AS global_mean
FROM (SELECT 'user' AS kind, user_id AS entity_id, n AS n_ratings, bias FROM users_10
      UNION ALL SELECT 'article', * FROM articles_10)"""

RECOMMEND_BY_PREFERENCE = f"""
WITH {common.VALID_RATINGS_CTE},
liked AS (
    SELECT article_id, category, count(*) FILTER (rating >= 4) AS n_likes
    FROM articles LEFT JOIN valid USING (article_id) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_likes DESC, article_id)::INT AS rank,
       article_id, category, n_likes
FROM (SELECT DISTINCT user_id, unnest(preferred_categories) AS category FROM readers)
JOIN liked USING (category) ANTI JOIN valid USING (user_id, article_id)
QUALIFY rank <= 10"""
