"""Shared common table expressions (CTEs) for the DuckDB reference SQL.

The SQL favours readability over scalability. The tests compare each query's output with that of
its reference SQL, run against views named after the tables.
"""

# Unicode whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"
ARTICLE_TEXT = "coalesce(headline, '') || ' ' || coalesce(short_description, '')"


def strip_non_letters(text: str) -> str:
    return f"regexp_replace({text}, '[^a-zA-Z{WHITESPACE_CHARS}]', '', 'g')"


def words(text: str, min_length: int) -> str:
    return f"[w FOR w IN string_split_regex({text}, '[{WHITESPACE_CHARS}]+') IF length(w) >= {min_length}]"


def tokenize_normalized(text: str = ARTICLE_TEXT) -> str:
    return words(f"lower({strip_non_letters(text)})", 3)


def stop_words_subquery(list_name: str) -> str:
    return f"(SELECT word FROM stop_words WHERE list_name = '{list_name}')"


def top_categories_subquery(table: str, n: int = 15) -> str:
    return f"""(SELECT category FROM {table} WHERE category IS NOT NULL
                GROUP BY category ORDER BY count(*) DESC, category LIMIT {n})"""


def extract_json_fields(record: str) -> str:
    def extract_string(name: str) -> str:
        return f"""(SELECT arg_max_null(if(type = 'VARCHAR', value ->> '$', NULL), id)
                    FROM json_each({record}) WHERE key = '{name}')"""

    string_fields = "link", "headline", "category", "short_description", "authors"
    date_expr = rf"try_cast(regexp_extract({extract_string('date')}, '^\d\d\d\d-\d\d-\d\d$') AS DATE) AS date"
    return ", ".join(
        [*(f"{extract_string(name)} AS {name}" for name in string_fields), date_expr]
    )


def cleaned_texts_cte(table: str, key: str) -> str:
    """Build the ``cleaned`` CTE: ``table`` plus its processed title, processed content and content word count."""
    without_tags = r"regexp_replace(lower(raw), '<[^\n]*?>', '', 'g')"
    letters_only = strip_non_letters(
        f"regexp_replace({without_tags}, '(http|www)[^{WHITESPACE_CHARS}]+', '', 'g')"
    )
    return f"""
raw_texts AS (
    SELECT {key}, 'title' AS part, headline AS raw FROM {table}
    UNION ALL SELECT {key}, 'content', short_description FROM {table}),
split_texts AS (
    SELECT {key}, part, flatten([
        CASE WHEN x IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')
             THEN [x[:3], x[4:]] ELSE [x] END
        FOR x IN {words(letters_only, 1)}]) AS tokens
    FROM raw_texts),
lemmas AS (
    SELECT form, first(lemma ORDER BY length(lemma), lemma) AS lemma
    FROM word_forms WHERE word_class = 'noun' GROUP BY form),
joined_texts AS (
    SELECT {key},
           string_agg(coalesce(lemma, token), ' ' ORDER BY place) FILTER (part = 'title') AS title,
           string_agg(coalesce(lemma, token), ' ' ORDER BY place) FILTER (part = 'content') AS body,
           count(*) FILTER (part = 'content') AS n
    FROM (SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM split_texts)
    LEFT JOIN lemmas ON form = token
    WHERE length(token) >= 3 AND token NOT IN {stop_words_subquery("cleaning")}
    GROUP BY {key}),
cleaned AS (
    SELECT {table}.*, coalesce(title, '') AS processed_title,
           coalesce(body, '') AS processed_content,
           processed_title || ' ' || processed_content AS combined_text,
           coalesce(n, 0)::INT AS word_count
    FROM {table} LEFT JOIN joined_texts USING ({key}))"""


def tfidf_weights_cte(
    documents: str, max_terms: int, min_df: int, max_df_ratio: float, tf_expr: str
) -> str:
    """Build the ``vocabulary`` and TF-IDF ``weights`` CTEs from ``mentions(article_id, term)``."""
    n_documents = f"(SELECT count(*) FROM {documents})"
    return f"""
vocabulary AS (
    SELECT term, count(DISTINCT article_id) AS df, count(*) AS occurrences,
           1 + ln((1 + {n_documents}) / (1 + count(DISTINCT article_id))) AS idf
    FROM mentions GROUP BY term HAVING df BETWEEN {min_df} AND {max_df_ratio} * {n_documents}
    ORDER BY occurrences DESC, term LIMIT {max_terms}),
weights AS (
    SELECT article_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY article_id)) AS weight
    FROM (SELECT article_id, term, ({tf_expr}) * any_value(idf) AS raw
          FROM mentions JOIN vocabulary USING (term) GROUP BY article_id, term))"""


ARCHIVE_TFIDF_CTE = f"""
mentions AS (
    SELECT * FROM (SELECT article_id, unnest({tokenize_normalized()}) AS term FROM articles)
    WHERE term NOT IN {stop_words_subquery("vectorizer")}),
{tfidf_weights_cte("articles", 5000, 5, 0.85, "count(*)")}"""

LABELLED_ARTICLES_CTE = f"""
complete AS (
    SELECT * FROM articles
    WHERE headline IS NOT NULL AND short_description IS NOT NULL AND category IS NOT NULL),
labelled AS (
    SELECT article_id, category, (dense_rank() OVER (ORDER BY category) - 1)::INT AS label,
           {strip_non_letters(f"lower({ARTICLE_TEXT})")} AS text
    FROM complete WHERE category IN {top_categories_subquery("complete")})"""

# DuckDB accepts a trailing comma before a closing brace, which is invalid JSON, so reject it explicitly.
PARSED_LINES_CTE = r"""
parsed_lines AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{')
                        AND NOT regexp_matches(line, ',\s*\}\s*$') THEN line::JSON END AS record
    FROM feed_lines)"""

FEED_RECORDS_CTE = f"""{PARSED_LINES_CTE},
deliveries AS (SELECT line_id, {extract_json_fields("record")} FROM parsed_lines WHERE record IS NOT NULL)"""

FILLED_ARTICLES_CTE = """
filled AS (
    SELECT article_id, coalesce(link, '') AS link, coalesce(headline, '') AS headline,
           coalesce(category, '') AS category, short_description, coalesce(authors, '') AS authors, date
    FROM articles WHERE short_description IS NOT NULL)"""

POINTS_CTE = """
points AS (
    SELECT article_id, category, features::DOUBLE[] AS v
    FROM article_vectors LEFT JOIN articles USING (article_id)
    WHERE len(features) = 100 AND len([x FOR x IN features IF isfinite(x)]) = 100)"""

CENTROID_ASSIGNMENTS_CTE = f"""{POINTS_CTE},
centres AS (
    SELECT category AS centre_category, (row_number() OVER (ORDER BY category) - 1)::INT AS cluster,
           list(mean ORDER BY place) AS centre
    FROM (SELECT category, place, avg(v[place]) AS mean FROM points, range(1, 101) places(place)
          WHERE category IN {top_categories_subquery("points")} GROUP BY ALL)
    GROUP BY category),
assigned AS (
    SELECT article_id, category, cluster, centre_category, list_distance(v, centre) AS distance
    FROM points, centres
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY distance, cluster) = 1)"""

VALID_RATINGS_CTE = """
valid AS (
    SELECT DISTINCT * FROM ratings
    WHERE user_id IS NOT NULL AND article_id IS NOT NULL AND rating BETWEEN 1 AND 5)"""

MESSAGES_CTE = "messages AS (SELECT DISTINCT * FROM chat_messages)"

# Interest keywords, in the order they are listed in profiles.
_INTEREST_KEYWORDS = """[
    'technology', 'tech', 'ai', 'software', 'gadgets', 'business', 'finance', 'economy', 'stocks',
    'market', 'health', 'medical', 'fitness', 'wellness', 'nutrition', 'sports', 'football',
    'basketball', 'tennis', 'olympics', 'entertainment', 'movies', 'music', 'celebrity', 'art',
    'science', 'research', 'space', 'climate', 'biology']"""

INTERESTS_CTE = f"""
keywords AS (SELECT unnest({_INTEREST_KEYWORDS}) AS interest, unnest(range(30)) AS place),
answers AS (
    SELECT conv_id, reply_to AS turn, min(messages.turn) AS reply_turn FROM messages
    WHERE role = 'assistant' AND http_status = 200 GROUP BY conv_id, reply_to),
voiced AS (
    SELECT * FROM messages JOIN answers USING (conv_id, turn)
    JOIN keywords ON contains(lower(content), interest) WHERE role = 'user'),
firsts AS (SELECT conv_id, interest, place, min(turn) AS first_turn FROM voiced GROUP BY ALL)"""

CARD_DISPLAYS_CTE = f"""
replies AS (
    SELECT conv_id, turn, coalesce(len(parts) > 1, false) AS has_marker, parts[1] AS shown_text,
           coalesce([regexp_replace(piece, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')
                     FOR piece IN string_split(parts[2], ',')], []) AS categories
    FROM (SELECT *, string_split(content, '[NEWS_RECOMMENDATIONS]') AS parts
          FROM messages WHERE role = 'assistant')),
displays AS (
    SELECT conv_id, turn,
           row_number() OVER (PARTITION BY conv_id, turn ORDER BY piece, card_id)::INT AS slot,
           news_cards.*
    FROM (SELECT conv_id, turn, unnest(categories) AS wanted,
                 generate_subscripts(categories, 1) AS piece FROM replies)
    JOIN news_cards ON category = wanted)"""
