import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from gatehouse.llm import queries
from gatehouse.llm.chat import MAX_PART_TURNS, format_conversations, parse_turns
from gatehouse.runtime.actions import create_small_dataframe
from tests.llm.corpora import (
    read_table,
    uses_python_execution,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# All turns in this file are synthetic. These fragments mimic the chat template's delimiters and escape sequences.
FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<text>",
    "<",
    "\\",
    "turn>",
    "/turn>",
    "text>",
    "\n",
    "assistant",
    "😀",
    "$1",
]


def turns(spark, rows):
    return create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def group_turns_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in conversations.items()
    }


def assert_round_trip(turns_df, rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id, conv_turns in group_turns_by_conversation(rows).items():
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256_hex(transcript),
                len(assistant_text),
                sha256_hex(assistant_text),
            )
        )
    assert_same_rows(
        queries.formatted_conversations(turns_df).drop("formatted_chars"), expected
    )


def test_turns_are_sorted_merged_escaped_and_masked(spark, tmp_path):
    rows = [
        (1, 3, "assistant", "<turn>"),
        (1, 0, "user", "é"),
        (1, 2, "assistant", "Yes"),
        (1, 1, "user", None),
    ]
    turns(spark, rows).write.parquet(f"{tmp_path}/turns")
    formatted_df = format_conversations(spark.read.parquet(f"{tmp_path}/turns"))
    (row,) = formatted_df.collect()
    assert (
        row.formatted
        == "<turn>user<text>é<text></turn>\n<turn>assistant<text>Yes<text><\\turn></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Yes",
        "<\\turn>",
    ]
    assert not uses_python_execution(formatted_df)


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_table(sample_dir, "conversations")]
    assert_round_trip(spark.read.parquet(f"{sample_dir}/conversations.parquet"), rows)


def test_edge_case_and_adversarial_turns_round_trip(spark):
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(5)))

    def make_turn(conv_id):
        role = rng.choice(
            ["user", "assistant", "assistant", None, make_adversarial_text()]
        )
        return (
            conv_id,
            rng.choice([None, -1, 0, 1, 2]),
            role,
            rng.choice([None, make_adversarial_text(), make_adversarial_text()]),
        )

    rows = [make_turn(rng.choice([None, *range(60)])) for _ in range(500)] + [
        make_turn(77) for _ in range(MAX_PART_TURNS * 2)
    ]
    rows += [
        *rows[:40],
        (88, 0, "assistant", "<" * 2_000_000),
        (88, 1, "assistant", "after"),
    ]
    assert_round_trip(
        with_conflicting_columns(turns(spark, rows), "part", "blocks", "formatted"),
        rows,
    )


def test_long_conversation_is_split_into_bounded_parts(spark, as_if_large):
    rows = [(1, i // 500, "user", f"{i:04d}") for i in range(1000)] + [
        (2, 0, "user", "short")
    ]
    parts = format_conversations(turns(spark, rows), part_chars=400)
    parts = sorted(
        parts.select(
            "conv_id", "part", "divided", parse_turns(F.col("formatted")).alias("turns")
        ).collect()
    )
    assert [part[:3] for part in parts] == [
        *((1, i, True) for i in range(20)),
        (2, 0, False),
    ]
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        row[2:] for row in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert queries.formatted_conversations(turns(spark, [])).collect() == []
