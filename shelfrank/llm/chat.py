"""ChatML rendering of multi-speaker conversations, once from each participant's perspective.

In each rendering, the participant's turns take the assistant role and are the training targets, while
other speakers are named users. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import exprs
from shelfrank.operators.joins import Dimension

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"


def render_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    system_speaker: str = "system",
    turns_per_part: int = 512,
) -> DataFrame:
    """Render the turns (`conv_id`, `turn`, the `speaker` column, `text`) for every participant.

    Output rows have `conv_id`, `perspective`, the rendered `text`, and `loss_spans`: the 0-based, half-open
    code point ranges covering the participant's own messages and end tokens. `turn_mask` flags the
    participant's turns. Turns by `system_speaker` keep the system role in every perspective.

    Long conversations are split into parts of `turns_per_part` turn numbers to limit row size.
    Concatenating the parts' texts by `first_turn` and `piece` reconstructs the full conversation.

    Identical rows are deduplicated. Turns with the same number are ordered deterministically, and null
    turn numbers sort first. Null text is treated as empty. A null speaker is rendered as a user named
    "unknown" and gets no perspective. Rows with a null `conv_id` are dropped, and other columns are
    ignored. "<|" in a text or name is escaped as "< |" to prevent special token injection.
    """
    valid_turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.col("turn").cast("long"),
        F.col(speaker).cast("string").alias("speaker"),
        F.expr("coalesce(text, '') AS text"),
    )
    valid_turns = _assign_parts(
        valid_turns.withColumn(
            "is_system", F.col("speaker").eqNullSafe(system_speaker)
        ),
        turns_per_part,
    )
    parts = valid_turns.groupBy("part").agg(
        *exprs(
            "array_sort(collect_set(struct(turn, speaker, is_system, text))) AS turns"
        )
    )
    participants = valid_turns.filter(
        "speaker IS NOT NULL AND NOT is_system"
    ).selectExpr("conv_id", "speaker AS perspective")
    perspectives = (
        valid_turns.select("conv_id", "part")
        .distinct()
        .join(participants.distinct(), "conv_id")
    )
    return _render_views(parts.join(perspectives.hint("shuffle_hash"), "part"))


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a `part` column by turn range. Oversized ranges are split by turn number, then by hash."""
    turns = turns.selectExpr(
        "*", f"try_subtract(turn, pmod(turn, {turns_per_part})) AS range_start"
    )
    turns = turns.selectExpr("*", "struct(conv_id, range_start) AS range")
    oversized_ranges = Dimension.build(
        turns.groupBy("range").count().filter(f"count > {2 * turns_per_part}")
    )
    first_turn = "if(count IS NULL, range_start, turn)"
    hash_bucket = (
        f"coalesce(pmod(xxhash64(speaker, text), count div {turns_per_part}), 0L)"
    )
    return oversized_ranges.attach(turns, "range").selectExpr(
        *turns.columns,
        f"struct(conv_id, {first_turn} AS first_turn, {hash_bucket} AS piece) AS part",
    )


def _escape_special_tokens(text: str) -> str:
    return f"replace({text}, '<|', '< |')"


def _render_views(perspectives: DataFrame) -> DataFrame:
    is_assistant = "turn.speaker <=> perspective"
    name = _escape_special_tokens(
        f"regexp_replace(coalesce(turn.speaker, '{UNKNOWN_SPEAKER}'), r'\\s', '_')"
    )
    role = f"if({is_assistant}, 'assistant', if(turn.is_system, 'system', 'user name=' || {name}))"
    messages = f"""transform(turns, turn -> struct(
        {is_assistant} AS is_own,
        '{TURN_START}' || {role} || '\\n' AS header,
        {_escape_special_tokens("turn.text")} || '{TURN_END}' AS body))"""
    body_start = "so_far.length + length(message.header)"
    body_end = f"{body_start} + length(message.body)"
    loss_spans = f"""aggregate(
        messages,
        struct(0 AS length, CAST(array() AS array<struct<start: int, end: int>>) AS spans),
        (so_far, message) -> struct(
            {body_end} + 1 AS length,
            if(message.is_own, array_append(so_far.spans, struct({body_start} AS start, {body_end} AS end)),
               so_far.spans) AS spans),
        whole -> whole.spans)"""
    return perspectives.selectExpr("*", f"{messages} AS messages").selectExpr(
        "conv_id",
        "perspective",
        "part.first_turn",
        "part.piece",
        "array_join(transform(messages, message -> message.header || message.body || '\\n'), '') AS text",
        f"{loss_spans} AS loss_spans",
        "messages.is_own AS turn_mask",
    )
