"""DuckDB reference SQL for the chat queries."""

from newsloom.queries import common_sql as common

REPLAY_CHAT_TURNS = f"""
WITH {common.MESSAGES_CTE}, {common.INTERESTS_CTE}, {common.CARD_DISPLAYS_CTE}
SELECT q.conv_id, q.turn, reply_turn IS NOT NULL AS answered,
       (SELECT coalesce(list(card_id ORDER BY slot), []) FROM displays d
        WHERE d.conv_id = q.conv_id AND d.turn = reply_turn) AS card_ids,
       (SELECT coalesce(list(interest ORDER BY first_turn, place), []) FROM firsts f
        WHERE f.conv_id = q.conv_id AND first_turn <= q.turn) AS interests
FROM messages q LEFT JOIN answers USING (conv_id, turn) WHERE role = 'user'"""

CHAT_INTEREST_PROFILES = f"""
WITH {common.MESSAGES_CTE}, {common.INTERESTS_CTE}
SELECT conv_id,
       coalesce(list(interest ORDER BY first_turn, place) FILTER (interest IS NOT NULL), []) AS interests
FROM (SELECT DISTINCT conv_id FROM messages) LEFT JOIN firsts USING (conv_id) GROUP BY conv_id"""

ARTICLES_FOR_CHAT_INTERESTS = f"""
WITH {common.MESSAGES_CTE}, {common.INTERESTS_CTE},
tagged AS (SELECT * FROM articles JOIN keywords ON contains(lower(headline), interest))
SELECT conv_id,
       row_number() OVER (PARTITION BY conv_id ORDER BY date DESC NULLS LAST, article_id DESC)::INT AS rank,
       article_id, headline
FROM (SELECT DISTINCT conv_id, article_id, headline, date FROM firsts JOIN tagged USING (interest))
QUALIFY rank <= 5"""

MERGE_READER_INTERESTS = f"""
WITH {common.MESSAGES_CTE}, {common.INTERESTS_CTE}
SELECT user_id, interest, count(*) AS n_messages, min(sent_at) AS first_sent_at
FROM voiced WHERE user_id IS NOT NULL GROUP BY ALL"""

CONVERSATION_HISTORY = """
SELECT conv_id, (count(*) + 1)::INT AS n_messages,
       [{'role': 'system', 'content': 'Recommend news.'}]
           || list({'role': role, 'content': content} ORDER BY turn) AS messages
FROM (SELECT DISTINCT * FROM chat_messages) GROUP BY conv_id"""

CHAT_REQUEST_SIZES = f"""
WITH {common.MESSAGES_CTE}
SELECT conv_id, turn, 1 + count(*) OVER so_far AS n_messages,
       (15 + sum(coalesce(length(content), 0)) OVER so_far)::BIGINT AS n_chars
FROM messages WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn) QUALIFY role = 'user'"""

PARSE_REPLY_MARKERS = (
    f"WITH {common.MESSAGES_CTE}, {common.CARD_DISPLAYS_CTE} SELECT * FROM replies"
)

RECOMMENDATION_CARDS = (
    f"WITH {common.MESSAGES_CTE}, {common.CARD_DISPLAYS_CTE} SELECT * FROM displays"
)
