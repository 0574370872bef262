"""The chat job: replay the assistant's log turn by turn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import chat
from newsloom.session import run_concurrently, materialize
from newsloom.sources.folder import JobFolder
from newsloom.sources.tables import read_table


def run_chat_replay(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Write the tables ``turns``, ``history`` and ``interests``, and return ``turns``.

    The history has one row per message and is globally sorted across its files, so long
    conversations span multiple partitions instead of causing skew.
    """
    messages = read_table(spark, data_dir, "chat_messages")
    cards = read_table(spark, data_dir, "news_cards")
    timelines = materialize(chat.build_interest_timelines(messages))
    folder = JobFolder(spark, output_path)
    turns, _, _ = run_concurrently(
        spark,
        lambda: folder.write_table(
            "turns", chat.replay_turns(messages, cards, timelines)
        ),
        lambda: folder.write_table(
            "history", chat.deduplicate_messages(messages).orderBy(chat.MESSAGE_KEY)
        ),
        lambda: folder.write_table(
            "interests", chat.interest_profiles(messages, timelines)
        ),
    )
    return turns
