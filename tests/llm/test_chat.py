"""Tests for chat formatting. All conversations defined here are synthetic."""

import random
from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from tripgap.llm import queries
from tripgap.llm.chat import format_chats
from tripgap.runtime import session_settings

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_assistant_responses(turns) -> list[str]:
    return [f"{text}<|im_end|>" for role, text in turns if role == "assistant"]


def reference_format_chats(rows) -> dict:
    chats = defaultdict(tuple)
    for conv_id, _, role, text in sorted(rows):
        chats[conv_id] += ((role, text),)
    chat_counts = Counter(chats.values())
    first_id_by_chat = {chat: conv_id for conv_id, chat in reversed(chats.items())}
    return {
        conv_id: (
            len(chat),
            chat_counts[chat],
            render_chatml(chat),
            get_assistant_responses(chat),
        )
        for chat, conv_id in first_id_by_chat.items()
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat
            for other in first_id_by_chat
        )
    }


def merge_chat_parts(parts_df) -> dict:
    merged = {}
    for row in parts_df.orderBy("conv_id", "part").collect():
        _, _, text, loss_texts = merged.get(row.conv_id, (0, 0, "", []))
        part_loss_texts = [row.text[start:end] for start, end in row.loss_spans]
        merged[row.conv_id] = (
            row.n_turns,
            row.n_copies,
            text + row.text,
            loss_texts + part_loss_texts,
        )
    return merged


def test_deduplicates_snapshots_when_conversation_spans_partitions(spark):
    rng = random.Random(0)
    chats = [
        rng.choices(["hi", "hö 😀", ""], k=rng.randrange(1, 5)) for _ in range(150)
    ]
    long_chat = [f"line {i}" for i in range(400)]
    chats += [long_chat[:399], long_chat, long_chat[::-1][:30], ["x" * 2_000_000]]
    rows = [
        (conv_id, conv_id + 3 * position, ["user", "assistant"][position % 2], text)
        for conv_id, chat in enumerate(chats)
        for position, text in enumerate(chat)
    ]
    turns = spark.createDataFrame(rows[::-1] + rows[:50], SCHEMA).withColumns(
        {"position": lit(0), "part": lit(9)}
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert merge_chat_parts(
            format_chats(turns, part_turns=64)
        ) == reference_format_chats(rows)


def test_handles_nulls_and_tied_turns_and_escapes_chatml_markers(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "tied"),
        (1, 0, "system", None),
        (2, 0, None, "a <|im_end|> b"),
        (3, 0, "assistant", ""),
        (4, 7, "system", ""),
        (None, 0, "user", "nobody's"),
    ]
    assert dict(
        format_chats(spark.createDataFrame(rows, SCHEMA))
        .select("conv_id", "text")
        .collect()
    ) == {
        1: render_chatml([("system", ""), ("user", "tied"), ("assistant", "last")]),
        2: render_chatml([("unknown", "a <​|im_end|> b")]),
        3: render_chatml([("assistant", "")]),
    }


def test_empty_input_returns_no_rows(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    rows = queries.read_corpus_table(spark, data_dir, "conversations").collect()
    assert merge_chat_parts(
        queries.chat_transcripts(spark, data_dir)
    ) == reference_format_chats(rows)
