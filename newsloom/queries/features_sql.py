"""DuckDB reference SQL for the TF-IDF and feature vector queries."""

from newsloom.queries import common_sql as common

_CLASSIFIER_TOKENS_CTE = f"""{common.LABELLED_ARTICLES_CTE},
kept_words AS (
    SELECT * FROM (SELECT article_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
                   FROM (SELECT article_id, {common.words("text", 2)} AS words FROM labelled))
    WHERE word NOT IN {common.stop_words_subquery("vectorizer")})"""

TFIDF_VOCABULARY = f"""
WITH {common.ARCHIVE_TFIDF_CTE}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, df, occurrences, idf
FROM vocabulary"""

TFIDF_WEIGHTS = f"WITH {common.ARCHIVE_TFIDF_CTE} SELECT * FROM weights"

TFIDF_TRANSFORM_MESSAGES = f"""
WITH {common.ARCHIVE_TFIDF_CTE}, {common.MESSAGES_CTE},
counted AS (
    SELECT conv_id, turn, term, sum(idf) AS raw
    FROM (SELECT *, unnest({common.tokenize_normalized("content")}) AS term FROM messages WHERE role = 'user')
    JOIN vocabulary USING (term) GROUP BY ALL)
SELECT conv_id, turn, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY conv_id, turn)) AS weight
FROM counted"""

BIGRAM_TFIDF_SUBLINEAR = f"""
WITH {_CLASSIFIER_TOKENS_CTE},
mentions AS (
    SELECT article_id, word AS term FROM kept_words
    UNION ALL
    SELECT article_id, word || ' ' || lead(word) OVER (PARTITION BY article_id ORDER BY place) AS pair
    FROM kept_words QUALIFY pair IS NOT NULL),
{common.tfidf_weights_cte("labelled", 3000, 5, 1, "1 + ln(count(*))")}
SELECT * FROM weights"""

SCALED_TERM_WEIGHTS = f"""
WITH {_CLASSIFIER_TOKENS_CTE},
mentions AS (SELECT article_id, word AS term FROM kept_words),
{common.tfidf_weights_cte("labelled", 1000, 10, 1, "1 + ln(count(*))")},
deviations AS (
    SELECT term, stddev_pop(coalesce(weight, 0)) AS deviation
    FROM (SELECT article_id, term FROM labelled, vocabulary) LEFT JOIN weights USING (article_id, term)
    GROUP BY term)
SELECT article_id, term, weight, weight / if(deviation < 1e-12, 1, deviation) AS scaled
FROM weights JOIN deviations USING (term)"""

DOCUMENT_VECTORS = f"""
WITH documents AS (SELECT article_id, {common.tokenize_normalized()} AS words FROM articles),
known AS (
    SELECT article_id, embedding
    FROM (SELECT article_id, unnest(words) AS word FROM documents) JOIN word_vectors USING (word)
    WHERE len(embedding) = 100 AND len([x FOR x IN embedding IF isfinite(x)]) = 100),
means AS (
    SELECT article_id, any_value(n) AS n, list(mean ORDER BY place) AS mean
    FROM (SELECT article_id, place, count(*) AS n, avg(value) AS mean
          FROM (SELECT article_id, unnest(embedding) AS value, unnest(range(100)) AS place FROM known)
          GROUP BY ALL)
    GROUP BY article_id)
SELECT article_id, len(words)::INT AS n_words, coalesce(n, 0)::INT AS n_known,
       coalesce(mean, repeat([0::DOUBLE], 100)) AS features
FROM documents LEFT JOIN means USING (article_id)"""

CATEGORY_INDICATORS = f"""
WITH main AS {common.top_categories_subquery("articles")}
SELECT article_id, articles.category,
       list((articles.category = main.category)::INT ORDER BY main.category) AS features
FROM articles, main WHERE articles.category IN (SELECT category FROM main) GROUP BY ALL"""

STANDARDIZE_VECTORS = f"""
WITH {common.POINTS_CTE},
scaled AS (
    SELECT article_id, place,
           coalesce((value - avg(value) OVER same) / nullif(stddev_pop(value) OVER same, 0), 0) AS z
    FROM (SELECT article_id, unnest(v) AS value, unnest(range(100)) AS place FROM points)
    WINDOW same AS (PARTITION BY place))
SELECT article_id, list(z ORDER BY place) AS features FROM scaled GROUP BY article_id"""

CATEGORY_KEYWORDS = f"""
WITH {common.ARCHIVE_TFIDF_CTE},
scores AS (SELECT category, term, sum(weight) AS score FROM weights NATURAL JOIN articles GROUP BY ALL)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY round(score, 6) DESC, term)::INT AS rank,
       term, score, n_articles
FROM scores JOIN (SELECT category, count(*) AS n_articles FROM articles GROUP BY ALL) USING (category)
QUALIFY rank <= 10"""

WORD_CLOUD_FREQUENCIES = f"""
WITH counted AS (
    SELECT category, word, count(*) AS occurrences
    FROM (SELECT category, unnest({common.tokenize_normalized()}) AS word FROM articles)
    WHERE category IS NOT NULL AND word NOT IN {common.stop_words_subquery("cleaning")} GROUP BY ALL)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY occurrences DESC, word)::INT AS rank,
       word, occurrences, occurrences / max(occurrences) OVER (PARTITION BY category) AS weight
FROM counted QUALIFY rank <= 100"""
