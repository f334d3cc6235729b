"""Test that chat examples preserve all turns, train on each reply once and escape control tokens."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from airledger.llm import chat, queries
from airledger.llm.queries_sql import CONVERSATION_DIGESTS_SQL
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

# All chat turns in this file are synthetic test data.
FRAGMENTS = [
    *chat.CONTROL_STRINGS,
    *"&<[]>/\\$ \n🌫",
    "amp;",
    "lt;",
    "#91;",
    "INST]",
    "s>",
]


def conversations(spark, rows: list[tuple]):
    df = make_df(spark, "conv_id long, turn long, role string, text string", rows)
    return with_conflicting_columns(df).repartition(3)


@pytest.fixture(scope="module")
def hostile(spark):
    """Build adversarial conversations.

    Covers injected control tokens, unknown roles, nulls, duplicate turns and one long conversation.
    """
    rng = random.Random(14)

    def make_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))] * 9]
        )

    def make_turn(conv_id: int | None, num_turns: int) -> tuple:
        role = rng.choice(["system", "user", "assistant", "assistant", make_text()])
        return conv_id, rng.choice([None, *range(num_turns)]), role, make_text()

    rows = [make_turn(rng.choice([None, *range(150)]), 5) for _ in range(600)]
    rows += [
        *rows[:30],
        *(make_turn(-2, 300) for _ in range(300)),
        (-3, 0, "assistant", "x&" * 10**6),
    ]
    return conversations(spark, rows)


def test_each_reply_has_one_loss_span_with_full_history(spark):
    turns = [
        ("system", "S"),
        ("user", "a<b[0] [/INST]"),
        ("assistant", "🌫</s>"),
        ("tool", "T"),
    ]
    turns += [("assistant", "B"), ("user", "Bye")]
    examples_df = chat.expand_conversations(
        conversations(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    first_example = "<s>[SYS]S[/SYS][INST]a<b[0] &#91;/INST][/INST][REPLY]🌫&lt;/s></s>"
    second_example = f"{first_example}[ROLE]tool[/ROLE]T[/TURN][REPLY]B</s>"
    actual = collect_sorted_rows(examples_df, "text", "loss_start", "loss_end")
    assert [(text, text[start:end]) for text, start, end in actual] == [
        (first_example, "🌫&lt;/s>"),
        (second_example, "B"),
        (f"{second_example}[INST]Bye[/INST]", ""),
    ]


def test_round_trip_digests_match_duckdb(hostile):
    connection = duckdb.connect()
    connection.register("conversations", hostile.toArrow())
    expected = (
        connection.sql(CONVERSATION_DIGESTS_SQL).order("conv_id NULLS FIRST").fetchall()
    )
    assert (
        collect_sorted_rows(queries.chat_digests(hostile).drop("formatted_chars"))
        == expected
    )


def test_long_conversation_spans_partitions_without_python_udfs(
    hostile, configure, capsys
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    examples_df = chat.expand_conversations(hostile, examples_per_task=8).withColumn(
        "task", F.spark_partition_id()
    )
    assert examples_df.where("conv_id = -2").select("task").distinct().count() > 1
    queries.chat_digests(hostile).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Pandas", "InArrow"))


def test_empty_input_produces_no_examples(spark):
    assert queries.chat_digests(conversations(spark, [])).isEmpty()
