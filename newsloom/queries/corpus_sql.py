"""DuckDB reference SQL for the loading, profiling and preparation queries."""

from newsloom.queries import common_sql as common


def _corpus_cte(n_categories: int) -> str:
    return f"""{common.FILLED_ARTICLES_CTE},
main AS (SELECT * FROM articles WHERE category IN {common.top_categories_subquery("articles", n_categories)}),
with_content AS (SELECT * FROM filled SEMI JOIN main USING (article_id)),
originals AS (SELECT min(article_id) AS article_id, * EXCLUDE article_id FROM with_content GROUP BY ALL),
{common.cleaned_texts_cte("originals", "article_id")},
corpus AS (SELECT * FROM cleaned WHERE word_count >= 3)"""


_CORPUS_CTE = _corpus_cte(15)

LOAD_FEED_STRICT = f"""
WITH {common.PARSED_LINES_CTE}
SELECT file_name, count(*) AS n_lines, count(*) - count(record) AS n_bad,
       min(place) FILTER (record IS NULL) AS first_bad_line, n_bad = 0 AS accepted,
       if(n_bad = 0, n_lines, 0) AS n_loaded
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS place FROM parsed_lines)
GROUP BY file_name"""

_LOAD_METHODS_CTE = rf"""{common.PARSED_LINES_CTE},
files AS (
    SELECT file_name, string_agg(line, chr(10) ORDER BY line_id) AS whole,
           count(*) FILTER (record IS NULL AND regexp_matches(line, '[^{common.WHITESPACE_CHARS}]')) AS n_bad
    FROM parsed_lines GROUP BY file_name),
methods AS (
    SELECT *, CASE WHEN json_valid(whole) AND regexp_matches(whole, '^\s*\[')
                        AND NOT regexp_matches(whole, ',\s*\]\s*$') THEN 'array'
                   WHEN n_bad = 0 THEN 'lines' ELSE 'salvaged' END AS method
    FROM files)"""

FEED_FILE_METHODS = f"""
WITH {_LOAD_METHODS_CTE} SELECT file_name, method, if(method = 'array', 0, n_bad) AS n_skipped FROM methods"""

LOAD_FEED_WITH_FALLBACK = f"""
WITH {_LOAD_METHODS_CTE},
records AS (
    SELECT file_name, method, unnest(elements) AS record, generate_subscripts(elements, 1) AS place
    FROM (SELECT *, if(method = 'array', whole, '[]')::JSON::JSON[] AS elements FROM methods)
    UNION ALL
    SELECT file_name, method, record, line_id
    FROM parsed_lines JOIN methods USING (file_name) WHERE method != 'array')
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY place) AS record_no, method,
       {common.extract_json_fields("record")}
FROM records WHERE json_type(record) = 'OBJECT'"""

MERGE_FEED_INTO_ARTICLES = f"""
WITH {common.FEED_RECORDS_CTE},
stored AS (
    SELECT * EXCLUDE article_id FROM articles WHERE link != ''
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY article_id DESC) = 1),
delivered AS (
    SELECT * EXCLUDE line_id FROM deliveries WHERE link != ''
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY line_id DESC) = 1),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM stored)
SELECT *, if(link IN (SELECT link FROM stored), 'updated', 'inserted') AS outcome FROM changed
UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (link)"""

ARTICLES_CSV_ROUND_TRIP = """
SELECT article_id, nullif(link, '') AS link, nullif(headline, '') AS headline,
       nullif(category, '') AS category, nullif(short_description, '') AS short_description,
       nullif(authors, '') AS authors, date
FROM articles"""

ALIGN_FEATURES_WITH_ARTICLES = f"""
WITH {common.POINTS_CTE}
SELECT article_id, status, category, if(status = 'ok', features, NULL) AS features
FROM (SELECT article_id, articles.category, features,
             CASE WHEN articles.article_id IS NULL THEN 'no_article'
                  WHEN article_vectors.article_id IS NULL THEN 'no_vector'
                  WHEN v IS NULL THEN 'bad_vector' ELSE 'ok' END AS status
      FROM articles FULL JOIN article_vectors USING (article_id) LEFT JOIN points USING (article_id))"""

PROFILE_ARTICLES = """
SELECT unnest(['link', 'headline', 'category', 'short_description', 'authors', 'date']) AS column_name,
       count(*) - unnest([count(link), count(headline), count(category), count(short_description),
                          count(authors), count(date)]) AS n_null,
       count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE article_id FROM articles))
           AS n_duplicate_rows
FROM articles"""

CATEGORY_DISTRIBUTION = """
SELECT category, count(*) AS n_articles,
       row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank,
       count(*) / sum(count(*)) OVER () AS share, rank <= 15 AS is_kept
FROM articles WHERE category IS NOT NULL GROUP BY category"""

CLEAN_MISSING_AND_DUPLICATES = f"""
WITH {common.FILLED_ARTICLES_CTE}
SELECT min(article_id) AS article_id, * EXCLUDE article_id, count(*) AS n_copies
FROM filled GROUP BY ALL"""

HEADLINE_ITEM_IDS = """
SELECT article_id, news_id, count(*) OVER shared AS n_articles,
       count(DISTINCT headline) OVER shared AS n_headlines
FROM (SELECT *, (unhex(md5(headline))::BIT::UHUGEINT % 1000000::UHUGEINT)::INT AS news_id
      FROM articles WHERE headline IS NOT NULL)
WINDOW shared AS (PARTITION BY news_id)"""

_TAG = r"'<[^\n]*?>'"
_ADDRESS = f"'(http|www)[^{common.WHITESPACE_CHARS}]+'"

STRIP_PAGE_MARKUP = f"""
WITH untagged AS (
    SELECT page_id, lower(coalesce(html, '')) AS lowered, regexp_replace(lowered, {_TAG}, '', 'g') AS rest
    FROM pages),
split AS (
    SELECT *, {common.words(common.strip_non_letters(f"regexp_replace(rest, {_ADDRESS}, '', 'g')"), 1)} AS words
    FROM untagged)
SELECT page_id, coalesce(array_to_string(words, ' '), '') AS text, len(words)::INT AS n_words,
       len(regexp_extract_all(lowered, {_TAG}))::INT AS n_tags,
       len(regexp_extract_all(rest, {_ADDRESS}))::INT AS n_urls
FROM split"""

SUFFIX_RULE_LEMMAS = f"""
WITH counted AS (
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest({common.tokenize_normalized()}) AS word FROM articles)
    WHERE word NOT IN {common.stop_words_subquery("cleaning")} GROUP BY word),
endings(plural, singular) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
           ('shes', 'sh'), ('men', 'man'), ('ies', 'y')),
offers AS (
    SELECT form AS word, lemma, 'dictionary' AS origin FROM word_forms WHERE word_class = 'noun'
    UNION ALL
    SELECT word, left(word, length(word) - length(plural)) || singular AS lemma, 'rule'
    FROM counted JOIN endings ON ends_with(word, plural)
    WHERE right(word, 2) NOT IN ('ss', 'us') AND lemma IN (SELECT word FROM counted)
    UNION ALL
    SELECT word, word, 'unchanged' FROM counted)
SELECT word, lemma, origin, occurrences FROM counted JOIN offers USING (word)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY origin, length(lemma), lemma) = 1"""

PREPARE_NEWS_CORPUS = f"WITH {_CORPUS_CTE} SELECT * FROM corpus"

REPUBLISH_NEWS_CORPUS = f"""
WITH merged AS ({MERGE_FEED_INTO_ARTICLES})
SELECT * EXCLUDE article_id FROM (
    WITH articles AS (SELECT row_number() OVER (ORDER BY link) AS article_id, * EXCLUDE outcome FROM merged),
    {_corpus_cte(20)}
    SELECT * FROM corpus)"""

PREPARATION_FUNNEL = f"""
WITH {_CORPUS_CTE},
sizes AS (
    SELECT [(SELECT count(*) FROM articles), (SELECT count(*) FROM main),
            (SELECT count(*) FROM with_content), (SELECT count(*) FROM originals),
            (SELECT count(*) FROM corpus)] AS n)
SELECT i::INT AS step_no, ['top_categories', 'missing_content', 'duplicates', 'too_short'][i] AS step,
       n[i] AS rows_in, n[i] - n[i + 1] AS rows_removed, n[i + 1] AS rows_out
FROM sizes, range(1, 5) steps(i)"""

CORPUS_SUMMARY = f"""
WITH {_CORPUS_CTE}
SELECT count(*) AS total_articles, avg(word_count) AS mean_words, median(word_count) AS median_words,
       min(word_count) AS min_words, max(word_count) AS max_words,
       count(DISTINCT category)::INT AS n_categories,
       (SELECT category FROM corpus GROUP BY category ORDER BY count(*) DESC, category LIMIT 1)
           AS top_category
FROM corpus"""

CORPUS_CATEGORY_DISTRIBUTION = f"""
WITH {_CORPUS_CTE}
SELECT category, count(*) AS n_articles,
       row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank,
       count(*) / sum(count(*)) OVER () AS share
FROM corpus GROUP BY category"""

WORD_COUNT_HISTOGRAM = f"""
WITH {_CORPUS_CTE},
bounds AS (
    SELECT if(min(word_count) = max(word_count), 0.5, 0)::DOUBLE AS pad,
           min(word_count) - pad AS lo, max(word_count) + pad AS hi
    FROM corpus)
SELECT bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
       count(*) FILTER (least(floor(50 * (word_count - lo) / (hi - lo)), 49) = bin) AS n_articles
FROM corpus, bounds, range(50) bins(bin) GROUP BY ALL"""
