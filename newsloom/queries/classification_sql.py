"""DuckDB reference SQL for the training data and evaluation queries."""

from newsloom.queries import common_sql as common

_LABEL_PREDICTION_PAIRS_CTE = """
pairs AS (
    SELECT tagger, category AS truth, guess
    FROM (SELECT DISTINCT * FROM category_guesses) JOIN articles USING (article_id)
    WHERE guess IS NOT NULL AND category IS NOT NULL),
classes AS (SELECT tagger, truth AS class FROM pairs UNION SELECT tagger, guess FROM pairs)"""

CLASSIFICATION_DATASET = f"WITH {common.LABELLED_ARTICLES_CTE} SELECT * FROM labelled"

CLASS_BALANCE_PLAN = f"""
WITH {common.LABELLED_ARTICLES_CTE}
SELECT category, n AS n_articles, sum(n) OVER () / (n * count(*) OVER ()) AS class_weight,
       greatest(n, max(n) OVER () // 2) AS target, target - n AS n_synthetic
FROM (SELECT category, count(*) AS n FROM labelled GROUP BY category)"""

CLASSIFICATION_REPORT = f"""
WITH {_LABEL_PREDICTION_PAIRS_CTE},
measures AS (
    SELECT tagger, class, count(*) FILTER (truth = class) AS support,
           coalesce(avg((truth = class)::INT) FILTER (guess = class), 0) AS p,
           coalesce(avg((guess = class)::INT) FILTER (truth = class), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM pairs JOIN classes USING (tagger) GROUP BY tagger, class)
SELECT tagger, 'class' AS row_kind, class AS category, p AS precision, r AS recall, f1, support
FROM measures
UNION ALL
SELECT tagger, 'macro', '', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM measures GROUP BY tagger
UNION ALL
SELECT tagger, 'weighted', '', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM measures GROUP BY tagger"""

CONFUSION_MATRIX = f"""
WITH {_LABEL_PREDICTION_PAIRS_CTE}
SELECT a.tagger, a.class AS actual, b.class AS predicted, count(truth) AS n_articles
FROM classes a JOIN classes b USING (tagger)
LEFT JOIN pairs ON pairs.tagger = a.tagger AND truth = a.class AND guess = b.class
GROUP BY ALL"""

BEST_TAGGER_BY_ACCURACY = f"""
WITH {_LABEL_PREDICTION_PAIRS_CTE}
SELECT *, row_number() OVER (ORDER BY accuracy DESC, tagger) = 1 AS is_best
FROM (SELECT tagger, count(*) AS n_scored, count(*) FILTER (truth = guess) AS n_correct,
             n_correct / n_scored AS accuracy
      FROM pairs GROUP BY tagger)"""
