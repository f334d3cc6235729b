"""Format conversations for fine-tuning, one example per assistant turn, using only Spark SQL.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi.</s>[ROLE]tool[/ROLE]42[/TURN]

A control string inside a text or role has its first character escaped as an HTML entity, as does
any literal occurrence of those entities. Everything else is unchanged, so no text can inject a
turn and the escaping is reversible.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOS_TOKEN = "<s>"
ASSISTANT = "assistant"
# Start and end markers for a turn of each standard role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
# Markers for any other role: before the role name, between it and the text, and after the text.
FALLBACK_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_MARKERS,
)

_ESCAPE_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}


def escape(text: Column) -> Column:
    """Escape the control strings in a text."""
    for char, entity in _ESCAPE_ENTITIES.items():
        reserved_tokens = (*_ESCAPE_ENTITIES.values(), *CONTROL_STRINGS)
        suffix_pattern = _alternation_pattern(
            token[1:] for token in reserved_tokens if token[0] == char
        )
        text = F.regexp_replace(text, f"{re.escape(char)}(?={suffix_pattern})", entity)
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    for char, entity in reversed(_ESCAPE_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def expand_conversations(
    conversations: DataFrame, examples_per_task: int = 32
) -> DataFrame:
    """Create one training example per assistant turn, with all preceding turns as its context.

    The input has a row of ``conv_id``, ``turn``, ``role`` and ``text`` per turn. The result has
    ``conv_id``, ``n_turns``, the formatted ``text``, ``is_whole`` if it includes all turns, and
    ``loss_start`` and ``loss_end``: the code point offsets of the last reply, the only trainable
    span. The reply's end marker follows and ends the text. A conversation that does not end in a
    reply also yields an example of all its turns, with an empty loss span, so no turn is dropped.

    Null texts and roles become empty strings. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept as separate turns. Rows with a null id form one
    conversation. Empty input gives empty output.

    A conversation's last example contains all of it, so it must fit in one row. Total output grows
    quadratically with its length, so examples are distributed in batches of ``examples_per_task``.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn_struct = F.struct(
        F.isnull("turn"), "turn", role.alias("role"), text.alias("text")
    )
    grouped_df = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns"),
        F.count("*").alias("total"),
    )

    def get_example_end(turn: Column, index: Column) -> Column:
        return F.when(
            (turn["role"] == ASSISTANT) | (index + 1 == F.col("total")), index + 1
        )

    formatted_df = grouped_df.select(
        "conv_id",
        F.transform(
            "turns", lambda turn: _format_turn(turn["role"], turn["text"])
        ).alias("turns"),
        F.array_compact(F.transform("turns", get_example_end)).alias("ends"),
    )
    batch_starts = F.sequence(
        F.lit(1 + examples_per_task), F.size("ends"), F.lit(examples_per_task)
    )
    multi_batch_df = formatted_df.where(F.size("ends") > examples_per_task)
    extra_batches_df = multi_batch_df.withColumn(
        "first", F.explode(batch_starts)
    ).repartition("conv_id", "first")
    batches_df = formatted_df.withColumn("first", F.lit(1)).union(extra_batches_df)
    n_turns = F.explode(F.slice("ends", F.col("first"), F.lit(examples_per_task)))
    examples_df = batches_df.withColumn("n_turns", n_turns).select(
        "conv_id",
        F.col("n_turns").cast("long"),
        F.concat_ws("", F.lit(BOS_TOKEN), F.slice("turns", 1, F.col("n_turns"))).alias(
            "text"
        ),
        F.element_at("turns", F.col("n_turns")).alias("last"),
        (F.col("n_turns") == F.size("turns")).alias("is_whole"),
    )

    start_marker, end_marker = ROLE_MARKERS[ASSISTANT]
    is_reply = F.col("last").startswith(start_marker)
    text_length = F.length("text").cast("long")
    loss_start = F.when(
        is_reply, text_length - F.length("last") + len(start_marker)
    ).otherwise(text_length)
    loss_end = F.when(is_reply, text_length - len(end_marker)).otherwise(text_length)
    return examples_df.withColumns(
        {"loss_start": loss_start, "loss_end": loss_end}
    ).drop("last")


def trainable_text() -> Column:
    """Return the unescaped text in the loss span of an ``expand_conversations`` row."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return unescape(F.substr("text", start + 1, end - start))


def parse(formatted_text: Column) -> Column:
    """Parse a formatted text back into an array of ``role`` and ``text`` structs."""
    role_start, role_end, turn_end = FALLBACK_MARKERS
    end_pattern = _alternation_pattern(
        [*(end_marker for _, end_marker in ROLE_MARKERS.values()), turn_end]
    )
    # Each segment is a turn without its end marker. The split leaves a trailing empty segment.
    segments = F.split(F.substr(formatted_text, F.lit(len(BOS_TOKEN) + 1)), end_pattern)

    def parse_turn(segment: Column) -> Column:
        role_and_text = F.split(
            F.substr(segment, F.lit(len(role_start) + 1)), re.escape(role_end)
        )
        turn = _unescape_turn(F.get(role_and_text, 0), F.get(role_and_text, 1))
        for role, (start_marker, _) in ROLE_MARKERS.items():
            text = F.substr(segment, F.lit(len(start_marker) + 1))
            turn = F.when(
                segment.startswith(start_marker), _unescape_turn(F.lit(role), text)
            ).otherwise(turn)
        return turn

    return F.transform(F.array_remove(segments, ""), parse_turn)


def _format_turn(role: Column, text: Column) -> Column:
    role_start, role_end, turn_end = map(F.lit, FALLBACK_MARKERS)
    start_marker = F.concat(role_start, escape(role), role_end)
    end_marker = turn_end
    for role_name, markers in ROLE_MARKERS.items():
        start_marker = F.when(role == role_name, markers[0]).otherwise(start_marker)
        end_marker = F.when(role == role_name, markers[1]).otherwise(end_marker)
    return F.concat(start_marker, escape(text), end_marker)


def _unescape_turn(role: Column, text: Column) -> Column:
    return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))


def _alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))
