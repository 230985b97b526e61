r"""Build chat training examples by prefix-target expansion: one example per assistant reply.

An example includes all earlier turns as context, and only its final reply is trainable, so each
reply is trained on exactly once, with its exact original context. Turns are formatted as
``<|role|>\ntext</s>``. Only built-in Spark expressions are used.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    inline,
    instr,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from quotemill.llm.expressions import null_to_empty
from quotemill.llm.tables import get_shuffle_partitions

ASSISTANT = "assistant"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>"
TURN_END = "</s>"

# This template's delimiters, plus those of other templates that tokenizers treat as special tokens.
CONTROL_STRINGS = (ROLE_OPEN, ROLE_CLOSE, TURN_END, "<s>", "[INST]", "[/INST]")

EXAMPLES_PER_TASK = 64


def escape(text: Column) -> Column:
    r"""Escape each control string with a backslash after its first character: ``<\/s>``.

    Already escaped strings get an extra backslash, which makes the escaping reversible.
    """
    return regexp_replace(text, _control_string_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _control_string_pattern(r"\\"), "$1")


def build_prefix_examples(
    turns: DataFrame, keep_unanswered: bool = False, train_turn_end: bool = False
) -> DataFrame:
    """Build one example per assistant turn from ``conv_id, turn, role, text`` rows.

    Output columns: ``conv_id``, the example's ``n_turns``, ``is_last`` within its conversation, the
    formatted ``text``, and the trainable code point range ``[loss_start, loss_end)``. The range
    covers the reply, plus its end-of-turn marker if ``train_turn_end`` is set. Turns after the last
    reply are dropped unless ``keep_unanswered`` adds an example with an empty range. ``is_spread``
    flags conversations with more than ``EXAMPLES_PER_TASK`` examples; any other conversation's
    examples stay in one partition.

    Null texts and roles are treated as empty. Turns are ordered by number with nulls last, then by
    role and text; duplicate rows are separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no examples. Each example is
    a single string and is never truncated, so a conversation must fit in one row. Output size is
    quadratic in conversation length, so long conversations are split across tasks.
    """
    transcripts = _format_transcripts(turns, keep_unanswered)
    is_long = size("targets") > EXAMPLES_PER_TASK
    chunk_starts = sequence(lit(1), size("targets"), lit(EXAMPLES_PER_TASK))
    chunked = (
        transcripts.filter(is_long)
        .withColumn("first", explode(chunk_starts))
        .withColumn("targets", F.slice("targets", col("first"), EXAMPLES_PER_TASK))
        # Fix the partition count, or AQE would coalesce partitions by their size before expansion.
        .repartition(get_shuffle_partitions(turns.sparkSession), "conv_id", "first")
        .drop("first")
        .withColumn("is_spread", lit(True))
    )
    targets = (
        transcripts.filter(~is_long)
        .withColumn("is_spread", lit(False))
        .unionByName(chunked)
    )

    end = col("end")
    reply_end = end - len(TURN_END)
    loss_end = when(col("is_reply"), end if train_turn_end else reply_end)
    loss_start = when(col("is_reply"), reply_end - col("text_chars"))
    return targets.select(
        "conv_id", "transcript", "is_spread", inline("targets")
    ).select(
        "conv_id",
        "n_turns",
        "is_last",
        left("transcript", end.cast("int")).alias("text"),
        coalesce(loss_start, end).alias("loss_start"),
        coalesce(loss_end, end).alias("loss_end"),
        "is_spread",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""
    header_end = f"{ROLE_CLOSE}\n"

    def parse_turn(turn: Column) -> Column:
        header_end_pos = instr(turn, header_end)
        role = substr(left(turn, header_end_pos - 1), lit(len(ROLE_OPEN) + 1))
        text = substr(turn, header_end_pos + len(header_end))
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def trainable_text() -> Column:
    """Return the unescaped text in an example's loss range."""
    start = col("loss_start")
    return unescape(substr("text", start + 1, col("loss_end") - start))


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation digests for validating examples against their source.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text and newline per turn) come from the
    last example. ``loss_chars`` and ``loss_sha256`` cover the trainable text of all examples in
    order, and ``formatted_chars`` is the total length of the examples.
    """
    # Aggregate separately so that examples that were not repartitioned avoid a second shuffle.
    is_spread = col("is_spread")
    return _aggregate_digests(examples.filter(~is_spread)).unionByName(
        _aggregate_digests(examples.filter(is_spread))
    )


def _aggregate_digests(examples: DataFrame) -> DataFrame:
    parsed = examples.select(
        "conv_id",
        "n_turns",
        when(col("is_last"), parse_turns(col("text"))).alias("turns"),
        trainable_text().alias("trainable"),
        length("text").alias("chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    replies = sort_array(collect_list(struct("n_turns", "trainable"))).trainable
    trainable = array_join(replies, "")
    return parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        length(trainable).cast("long").alias("loss_chars"),
        sha2(trainable, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def _control_string_pattern(suffix: str) -> str:
    """Build a regex for a (possibly escaped) control string's first character, then ``suffix``."""
    first_chars = re.escape("".join(sorted({token[0] for token in CONTROL_STRINGS})))
    tail_patterns = (
        rf"(?<={re.escape(token[0])})\\*+{re.escape(token[1:])}"
        for token in CONTROL_STRINGS
    )
    return f"([{first_chars}])(?={'|'.join(tail_patterns)}){suffix}"


def _format_transcripts(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Format each conversation once and collect the ``targets`` at which its examples end."""
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    header = concat(lit(ROLE_OPEN), escape(col("role")), lit(f"{ROLE_CLOSE}\n"))
    n_turns = col("n_turns")
    is_reply = col("is_reply")
    last_turn = F.max(when(is_reply | lit(keep_unanswered), n_turns)).over(full_window)
    turns_with_offsets = (
        turns.select(
            "conv_id",
            "turn",
            *(null_to_empty(name).alias(name) for name in ("role", "text")),
        )
        .withColumn("n_turns", row_number().over(turn_window).cast("long"))
        .withColumns(
            {"body": escape(col("text")), "is_reply": col("role") == ASSISTANT}
        )
        .withColumn("formatted", concat(header, "body", lit(TURN_END)))
        .withColumn("text_chars", length("body"))
        .withColumns(
            {
                "end": F.sum(length("formatted")).over(running_window),
                "is_last": n_turns == last_turn,
            }
        )
    )
    formatted = sort_array(collect_list(struct("n_turns", "formatted"))).formatted
    target = struct("n_turns", "is_last", "is_reply", "end", "text_chars")
    return turns_with_offsets.groupBy("conv_id").agg(
        array_join(formatted, "").alias("transcript"),
        sort_array(collect_list(when(is_reply | col("is_last"), target))).alias(
            "targets"
        ),
    )
