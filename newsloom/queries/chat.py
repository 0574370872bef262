"""Chat log queries: reader interests, assistant requests and displayed cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import chat
from newsloom.plans.chat_replay import run_chat_replay
from newsloom.plans.reader_interests import ReaderInterests
from newsloom.queries import inputs
from newsloom.session import materialize
from newsloom.sources.folder import JobFolder
from newsloom.sources.tables import read_table


def replay_chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's answered flag, displayed cards and cumulative interests."""
    return run_chat_replay(spark, data_dir, JobFolder.fresh(spark, "chat_replay").root)


def chat_interest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's interests, ordered by first mention."""
    messages = read_table(spark, data_dir, "chat_messages")
    return chat.interest_profiles(messages, chat.build_interest_timelines(messages))


def articles_for_chat_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent articles that match each conversation's interests."""
    timelines = chat.build_interest_timelines(
        read_table(spark, data_dir, "chat_messages")
    )
    return chat.find_matching_articles(
        timelines, inputs.read_repartitioned_table(spark, data_dir, "articles")
    )


def merge_reader_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each reader's interest profile incrementally from successive batches of the chat log."""
    profiles = ReaderInterests(JobFolder.fresh(spark, "reader_interests"))
    profiles.backfill(read_table(spark, data_dir, "chat_messages"))
    return profiles.read()


def conversation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message list for each conversation's next request, and write it as JSON Lines."""
    histories = materialize(
        chat.build_histories(read_table(spark, data_dir, "chat_messages"))
    )
    JobFolder.fresh(spark, "conversation_history").write_json(
        "conversations.json", histories
    )
    return histories


def chat_request_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message and character counts of each request to the assistant."""
    return chat.compute_request_sizes(read_table(spark, data_dir, "chat_messages"))


def parse_reply_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each assistant message into its display text and requested categories."""
    return chat.split_replies(read_table(spark, data_dir, "chat_messages"))


def recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue cards shown with each assistant message, in display order."""
    card_requests = chat.extract_card_requests(
        read_table(spark, data_dir, "chat_messages")
    )
    return chat.select_displayed_cards(
        card_requests, read_table(spark, data_dir, "news_cards")
    )
