"""DuckDB reference SQL for the streaming jobs' output tables after all input is processed."""

from newsloom.queries import common_sql as common

STREAM_DISTINCT_ARTICLES = f"WITH {common.FILLED_ARTICLES_CTE} SELECT DISTINCT * EXCLUDE article_id FROM filled"

STREAM_FEED_CLEANING = f"""
WITH {common.FEED_RECORDS_CTE}, {common.cleaned_texts_cte("deliveries", "line_id")}
SELECT line_id, category, processed_title, processed_content, word_count
FROM cleaned WHERE word_count >= 3"""

STREAM_CLUSTER_TOTALS = f"""
WITH {common.CENTROID_ASSIGNMENTS_CTE}
SELECT cluster, count(*) AS n_points, sum(distance * distance) AS inertia FROM assigned GROUP BY cluster"""

STREAM_ARTICLE_RATINGS = f"""
WITH {common.VALID_RATINGS_CTE}
SELECT article_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM valid GROUP BY article_id"""

STREAM_INTEREST_PROFILES = f"""
WITH {common.MESSAGES_CTE}, {common.INTERESTS_CTE} SELECT conv_id, interest, first_turn FROM firsts"""

STREAM_CARD_COUNTS = f"""
WITH {common.MESSAGES_CTE}, {common.CARD_DISPLAYS_CTE}
SELECT card_id, category, count(*) AS n_displays, count(DISTINCT (conv_id, turn)) AS n_messages
FROM displays GROUP BY ALL"""
