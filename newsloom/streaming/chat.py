"""Streaming jobs for the chat log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from newsloom.operators import chat
from newsloom.operators.partitioning import broadcast_if_small
from newsloom.sources.batch_table import BatchTable
from newsloom.sources.folder import JobFolder
from newsloom.streaming.job import StreamJob


def interest_profiles(messages: DataFrame, folder: JobFolder) -> StreamJob:
    """Build a job that upserts each conversation's interests with the first turn that mentions them.

    The state store holds one small entry per question, so a question and its reply can arrive in either order.
    On a key conflict the table keeps the earliest turn, regardless of arrival order.
    """
    schema = "conv_id bigint, interest string, first_turn bigint"
    table = BatchTable(
        folder.child("interests"),
        schema,
        ["conv_id", "interest"],
        precedence="-first_turn",
    )
    questions_df = chat.merge_question_facts(chat.extract_question_facts(messages))
    return StreamJob(
        questions_df,
        table,
        lambda updates_df, _batch_id: chat.find_first_mentions(updates_df),
    )


def card_counts(messages: DataFrame, cards: DataFrame, folder: JobFolder) -> StreamJob:
    """Build a job that counts total displays and distinct messages per card."""
    mentions_df = chat.extract_card_requests(messages).selectExpr(
        "categories", "posexplode(categories) AS (piece, category)"
    )
    # Streaming does not support distinct counts, so count only each message's first mention of a category.
    mentions_df = mentions_df.selectExpr(
        "category", "array_position(categories, category) = piece + 1 AS is_first"
    )
    displays_by_card = mentions_df.join(broadcast_if_small(cards), "category").groupBy(
        "card_id", "category"
    )
    counts_df = displays_by_card.agg(
        expr("count(*) AS n_displays"), expr("count_if(is_first) AS n_messages")
    )
    schema = "card_id bigint, category string, n_displays bigint, n_messages bigint"
    return StreamJob(
        counts_df, BatchTable(folder.child("card_counts"), schema, keys=["card_id"])
    )
