"""Persistent per-reader interest profiles, updated incrementally from batches of the chat log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from newsloom.operators import chat
from newsloom.session import materialize
from newsloom.sources.batch_table import BatchTable
from newsloom.sources.folder import JobFolder

N_BATCHES = 3
_PROFILE_KEY = ["user_id", "interest"]


class ReaderInterests:
    """Maintains the interest profile table and a state table with one row per question.

    A question is counted once, in the first batch by which both the question and a successful
    reply have arrived. Late replies and duplicate rows therefore cannot distort the counts.
    """

    def __init__(self, folder: JobFolder):
        self.questions = BatchTable(
            folder.child("questions"),
            "conv_id bigint, turn bigint, keywords int, user_id bigint,"
            " sent_at timestamp_ntz, answered boolean",
            keys=chat.MESSAGE_KEY,
        )
        self.profiles = BatchTable(
            folder.child("profiles"),
            "user_id bigint, interest string, n_messages bigint, first_sent_at timestamp_ntz",
            keys=_PROFILE_KEY,
        )

    def apply(self, messages: DataFrame, batch: int) -> None:
        """Merge in batch number ``batch``. Batches must be applied in order; reapplying one is a no-op."""
        if self.profiles.has_batch(batch):
            return
        incoming = materialize(
            chat.merge_question_facts(chat.extract_question_facts(messages))
        )
        existing = self.questions.read(before=batch).join(
            incoming, chat.MESSAGE_KEY, "left_semi"
        )
        already_counted = existing.filter("answered AND keywords IS NOT NULL")
        merged = chat.merge_question_facts(incoming.unionByName(existing))
        updates = materialize(
            merged.join(already_counted, chat.MESSAGE_KEY, "left_anti")
        )
        self.questions.write(updates, batch)

        mentions = chat.mentions(updates).filter("user_id IS NOT NULL")
        deltas = _aggregate_profiles(
            mentions.selectExpr(
                *_PROFILE_KEY, "1L AS n_messages", "sent_at AS first_sent_at"
            )
        )
        existing_profiles = self.profiles.read(before=batch).join(
            deltas, _PROFILE_KEY, "left_semi"
        )
        self.profiles.write(
            _aggregate_profiles(deltas.unionByName(existing_profiles)), batch
        )

    def backfill(self, messages: DataFrame, n_batches: int = N_BATCHES) -> None:
        """Process a full log in equal ``logged_at`` intervals, resuming from the first incomplete batch."""
        logged_seconds = expr(
            "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', logged_at)"
        )
        min_seconds, max_seconds = messages.agg(
            F.min(logged_seconds), F.max(logged_seconds)
        ).first()
        if min_seconds is None:
            return
        interval = (max_seconds - min_seconds) // n_batches + 1
        for batch in range(n_batches):
            start = min_seconds + batch * interval
            self.apply(
                messages.filter(logged_seconds.between(start, start + interval - 1)),
                batch,
            )

    def read(self) -> DataFrame:
        return self.profiles.read()


def _aggregate_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy(_PROFILE_KEY).agg(
        F.sum("n_messages").alias("n_messages"),
        F.min("first_sent_at").alias("first_sent_at"),
    )
