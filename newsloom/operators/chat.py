"""Chat log transformations: answered questions, interests, message history and displayed cards.

Rows with the same ``conv_id`` and ``turn`` are duplicates of one message and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    lower,
    min_by,
    row_number,
    sort_array,
    struct,
)

from newsloom.functions import chat
from newsloom.operators.partitioning import find_hot_keys, join_lookup, salted_join
from newsloom.operators.ranking import add_running_totals, top_n_per_group

SYSTEM_PROMPT = "Recommend news."
MESSAGE_KEY = ["conv_id", "turn"]
IS_QUESTION = "role = 'user'"
IS_SUCCESSFUL_REPLY = (
    "role = 'assistant' AND http_status = 200 AND reply_to IS NOT NULL"
)


def add_keyword_mask(df: DataFrame, text_col: Column | str) -> DataFrame:
    """Add ``keywords``, a bitmask of the interest keywords found in ``text_col``."""
    # Exploding a one-element array keeps later filters from lower-casing once per keyword.
    lowercased = df.withColumn("lowered", explode(array(lower(text_col))))
    return lowercased.withColumn("keywords", chat.keyword_mask("lowered")).drop(
        "lowered"
    )


def extract_question_facts(messages: DataFrame) -> DataFrame:
    """Extract partial question records from messages, keyed by the question's ``conv_id`` and ``turn``.

    A question supplies ``keywords``, ``user_id`` and ``sent_at``; a successful reply sets
    ``answered``. Questions without keywords are dropped. Supports batch and streaming input.
    """
    relevant = messages.filter(f"{IS_QUESTION} OR ({IS_SUCCESSFUL_REPLY})")
    facts = add_keyword_mask(
        relevant, expr(f"if({IS_QUESTION}, content, NULL)")
    ).selectExpr(
        "conv_id",
        f"if({IS_QUESTION}, turn, reply_to) AS turn",
        "keywords",
        f"if({IS_QUESTION}, user_id, NULL) AS user_id",
        f"if({IS_QUESTION}, sent_at, NULL) AS sent_at",
        f"NOT {IS_QUESTION} AS answered",
    )
    return facts.filter("answered OR keywords > 0")


def merge_question_facts(facts: DataFrame) -> DataFrame:
    """Merge facts into one row per question. The merge is idempotent and ignores order and duplicates."""
    fact_cols = ("keywords", "user_id", "sent_at", "answered")
    return facts.groupBy(MESSAGE_KEY).agg(
        *(F.max(name).alias(name) for name in fact_cols)
    )


def mentions(questions: DataFrame) -> DataFrame:
    """Explode answered questions into one row per mentioned ``interest``."""
    return questions.filter("answered").withColumn(
        "interest", explode(chat.decode_keyword_mask("keywords"))
    )


def find_first_mentions(questions: DataFrame) -> DataFrame:
    """Return ``(conv_id, interest, first_turn)`` for the answered ``questions``."""
    return (
        mentions(questions)
        .groupBy("conv_id", "interest")
        .agg(expr("min(turn) AS first_turn"))
    )


def build_interest_timelines(messages: DataFrame) -> DataFrame:
    """Build a sorted ``timeline`` for each conversation with interests, with at most one entry per keyword."""
    entry = struct(
        "first_turn", chat.keyword_position("interest").alias("position"), "interest"
    )
    first_mentions = find_first_mentions(
        merge_question_facts(extract_question_facts(messages))
    )
    return first_mentions.groupBy("conv_id").agg(
        sort_array(collect_list(entry)).alias("timeline")
    )


def interest_profiles(messages: DataFrame, timelines: DataFrame) -> DataFrame:
    """Return ``(conv_id, interests)`` for every conversation, with interests ordered by first mention."""
    profiles = messages.select("conv_id").distinct().join(timelines, "conv_id", "left")
    return profiles.selectExpr(
        "conv_id", "coalesce(timeline.interest, array()) AS interests"
    )


def find_matching_articles(
    timelines: DataFrame, articles: DataFrame, n: int = 5
) -> DataFrame:
    """Return, per conversation, the ``n`` newest articles whose headline mentions one of its interests.

    Every such article is among the ``n`` newest for at least one keyword, so conversations only
    need to be joined with the top ``n`` articles per keyword.
    """
    newest_first = [desc_nulls_last("date"), desc("article_id")]
    tagged = add_keyword_mask(articles, "headline").select(
        "article_id",
        "headline",
        "date",
        explode(chat.decode_keyword_mask("keywords")).alias("interest"),
    )
    top_per_interest = top_n_per_group(tagged, ["interest"], newest_first, n).drop(
        "rank"
    )
    interests = timelines.selectExpr(
        "conv_id", "explode(timeline.interest) AS interest"
    )
    candidates = (
        interests.join(broadcast(top_per_interest), "interest")
        .drop("interest")
        .distinct()
    )
    ranked = top_n_per_group(candidates, ["conv_id"], newest_first, n)
    return ranked.select("conv_id", "rank", "article_id", "headline")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    return messages.select(*MESSAGE_KEY, "role", "content").distinct()


def build_histories(
    messages: DataFrame, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Aggregate each conversation into the message list that its next request would send."""
    system_message = struct(
        lit("system").alias("role"), lit(system_prompt).alias("content")
    )
    turns = expr(
        "transform(sort_array(collect_list(struct(turn, role, content))), m -> struct(m.role, m.content))"
    )
    histories = deduplicate_messages(messages).groupBy("conv_id")
    histories = histories.agg(concat(array(system_message), turns).alias("messages"))
    return histories.selectExpr("conv_id", "size(messages) AS n_messages", "messages")


def compute_request_sizes(
    messages: DataFrame, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Count the messages and characters in each question's request, which resends the full history."""
    lengths = messages.selectExpr(
        *MESSAGE_KEY, "role", "coalesce(length(content), 0) AS chars"
    ).distinct()
    totals = add_running_totals(
        lengths, "conv_id", ["turn"], {"sent": lit(1), "total": col("chars")}
    )
    return totals.filter(IS_QUESTION).selectExpr(
        *MESSAGE_KEY,
        "sent + 1 AS n_messages",
        f"total + {len(system_prompt)} AS n_chars",
    )


def split_replies(messages: DataFrame) -> DataFrame:
    """Parse each assistant message into its displayed text and requested categories."""
    return deduplicate_messages(messages.filter("role = 'assistant'")).select(
        *MESSAGE_KEY,
        chat.has_marker("content").alias("has_marker"),
        chat.shown_text("content").alias("shown_text"),
        chat.requested_categories("content").alias("categories"),
    )


def extract_card_requests(messages: DataFrame) -> DataFrame:
    """Return one ``(conv_id, turn, categories)`` row per assistant message with a marker (batch or streaming)."""
    marked_replies = messages.filter("role = 'assistant'").filter(
        chat.has_marker("content")
    )
    return marked_replies.select(
        *MESSAGE_KEY, chat.requested_categories("content").alias("categories")
    ).distinct()


def select_displayed_cards(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the catalogue cards displayed for each request, with a 1-based ``slot``."""
    exploded = requests.selectExpr(
        *MESSAGE_KEY, "posexplode(categories) AS (piece, category)"
    )
    slot = row_number().over(
        Window.partitionBy(MESSAGE_KEY).orderBy("piece", "card_id")
    )
    return join_lookup(exploded, cards, "category", "conv_id").select(
        *MESSAGE_KEY, slot.alias("slot"), *cards.columns
    )


def replay_turns(
    messages: DataFrame, cards: DataFrame, timelines: DataFrame
) -> DataFrame:
    """Return each question's answered flag, displayed cards and interests as of that turn."""
    replies = messages.filter(IS_SUCCESSFUL_REPLY).groupBy("conv_id", "reply_to")
    replies = replies.agg(min_by(chat.requested_categories("content"), "turn"))
    replies = replies.toDF(*MESSAGE_KEY, "categories")
    shown_cards = (
        select_displayed_cards(replies, cards)
        .groupBy(MESSAGE_KEY)
        .agg(_collect_in_slot_order("card_id"))
    )

    questions = messages.filter(IS_QUESTION).select(MESSAGE_KEY).distinct()
    turns = questions.join(replies, MESSAGE_KEY, "left").join(
        shown_cards, MESSAGE_KEY, "left"
    )
    turns = salted_join(
        turns, timelines, "conv_id", "turn", "left", find_hot_keys(messages, "conv_id")
    )
    return turns.selectExpr(
        *MESSAGE_KEY,
        "categories IS NOT NULL AS answered",
        "coalesce(card_id, array()) AS card_ids",
        "coalesce(filter(timeline, entry -> entry.first_turn <= turn).interest, array()) AS interests",
    )


def _collect_in_slot_order(column: str) -> Column:
    return expr(
        f"sort_array(collect_list(struct(slot, {column}))).{column} AS {column}"
    )
