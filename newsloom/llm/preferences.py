"""Format pairs of chosen and rejected conversations for preference training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    floor,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from newsloom.llm.lookup import LookupTable
from newsloom.session import materialize

_SIDES = ("chosen", "rejected")
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, messages: Column) -> Column:
        turns = transform(
            messages,
            lambda m: concat(self._header(m), self._body(m), lit(self.separator)),
        )
        return array_join(turns, "")

    def loss_mask(self, messages: Column) -> Column:
        """Return the spans of ``render(messages)`` to train on: the text and ``closing`` of the trained roles."""

        def accumulate_spans(acc: Column, message: Column) -> Column:
            start = acc["length"] + length(self._header(message))
            end = start + length(self._body(message))
            appended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(message["role"].isin(*self.trained_roles), appended).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        initial = struct(
            lit(0).alias("length"), array().cast(_SPANS_SCHEMA).alias("spans")
        )
        return aggregate(messages, initial, accumulate_spans)["spans"]

    def _header(self, message: Column) -> Column:
        return concat(lit(self.opening), message["role"], lit(self.after_role))

    def _body(self, message: Column) -> Column:
        return concat(message["text"], lit(self.closing))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 256,
    id_column: str = "conv_id",
) -> DataFrame:
    """Pair two ``(id, turn, role, text)`` tables by id, and split each pair where the conversations diverge.

    The common prefix, which ends before the first turn that differs or exists on only one side, is
    rendered once as ``prompt``. The remaining turns are rendered as ``chosen`` and ``rejected``, so the
    prompt plus a completion gives that side's full conversation. ``chosen_mask`` and ``rejected_mask``
    list the spans to train on, as end-exclusive code point offsets into the completion. If both sides
    are identical, ``fork_turn`` is null and both completions are empty.

    Each pair normally produces one row, with ``part`` 0. A conversation exceeding ``turns_per_row`` turns
    continues in further parts, whose columns concatenate in order, so no task collects an unbounded one.

    Duplicate rows count once. If a turn has conflicting messages, the smallest by role and text is used
    and the turn is counted in ``n_ambiguous_turns``. A null text is treated as empty and a null role as
    the template's ``missing_role``. Rows with a null id or turn are dropped, and other columns are
    ignored. Only built-in DataFrame functions are used.
    """
    turns = _prepare_messages(chosen, "chosen", template, id_column).unionByName(
        _prepare_messages(rejected, "rejected", template, id_column),
        allowMissingColumns=True,
    )
    is_ambiguous = [F.min(f"{side}_hash") != F.max(f"{side}_hash") for side in _SIDES]
    aligned = turns.groupBy("pair", "turn").agg(
        *(F.min(side).alias(side) for side in _SIDES),
        (is_ambiguous[0] | is_ambiguous[1]).alias("ambiguous"),
    )
    parts = materialize(
        aligned.groupBy("pair", floor(col("turn") / turns_per_row).alias("part")).agg(
            sort_array(collect_list(struct("turn", *_SIDES))).alias("turns"),
            F.min(expr("if(chosen <=> rejected, NULL, turn)")).alias("own_fork"),
            count_if("ambiguous").alias("n_ambiguous_turns"),
        )
    )
    fork_turns = parts.groupBy("pair").agg(
        F.min("own_fork").alias("fork"), count("*").alias("n_parts")
    )
    parts_with_fork = LookupTable.of(fork_turns.filter("n_parts > 1")).join(
        parts, "pair", how="left"
    )

    fork_turn = coalesce("fork", "own_fork")
    prompt_messages = F.filter(
        "turns", lambda turn: fork_turn.isNull() | (turn["turn"] < fork_turn)
    )["chosen"]
    completions = {
        side: array_compact(
            F.filter("turns", lambda turn: turn["turn"] >= fork_turn)[side]
        )
        for side in _SIDES
    }
    return parts_with_fork.select(
        col("pair").alias(id_column),
        "part",
        fork_turn.alias("fork_turn"),
        size(prompt_messages).alias("n_prompt_turns"),
        template.render(prompt_messages).alias("prompt"),
        *(
            template.render(messages).alias(side)
            for side, messages in completions.items()
        ),
        *(
            template.loss_mask(messages).alias(f"{side}_mask")
            for side, messages in completions.items()
        ),
        "n_ambiguous_turns",
    )


def _prepare_messages(
    turns: DataFrame, side: str, template: ChatTemplate, id_column: str
) -> DataFrame:
    role = coalesce("role", lit(template.missing_role))
    text = coalesce("text", lit(""))
    return turns.dropna(subset=[id_column, "turn"]).select(
        col(id_column).alias("pair"),
        "turn",
        struct(role.alias("role"), text.alias("text")).alias(side),
        xxhash64(role, text).alias(f"{side}_hash"),
    )
