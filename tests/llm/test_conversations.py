"""Tests for conversation repair. All chat turns are synthetic, and most are intentionally malformed."""

import random
import re

import pytest
from pyspark.sql import functions as F

from itinera.llm import conversations
from itinera.llm.conversations import repair_conversations, build_repair_report
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.llm.plain_repair import reference_repair_report
from tests.rows import tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
ENDINGS = [".", "!", "? \n\x0b", ".", "", " ", "…", ".\xa0"]


def broken_chats(sizes: list[int], seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)

    def generate_message_text(size: int) -> str | None:
        return rng.choice(
            [
                None,
                "",
                " \t\n",
                *[f"Olá {rng.randrange(size)}{rng.choice(ENDINGS)}"] * 12,
            ]
        )

    return [
        (
            conv_id or None,
            rng.choice([None, *[rng.randrange(-2, 2 * size)] * 9]),
            rng.choice(ROLES),
            generate_message_text(size),
        )
        for conv_id, size in enumerate(sizes)
        for _ in range(size)
    ]


def report(spark, rows: list[tuple]) -> list[tuple]:
    return tuples(
        build_repair_report(repair_conversations(spark.createDataFrame(rows, SCHEMA)))
    )


@pytest.mark.parametrize("long_messages", [conversations.LONG_MESSAGES, 3])
def test_repairs_match_reference_with_and_without_splitting(
    spark, monkeypatch, long_messages
):
    monkeypatch.setattr(conversations, "LONG_MESSAGES", long_messages)
    rows = broken_chats([9, *range(1, 13)] * 40)
    rows += rows[::17]
    chats = {}
    for conv_id, turn, role, text in rows:
        chats.setdefault(conv_id, []).append((turn, role or "", text or ""))
    assert report(spark, rows) == [
        reference_repair_report(*chat) for chat in chats.items()
    ]


def test_splits_skewed_conversation_into_sections_without_changing_result(
    spark, monkeypatch, no_broadcast
):
    rows = [*broken_chats([5, 7000, 5]), *[(1, 3, "user", "Again.")] * 3000]
    sections_df = repair_conversations(spark.createDataFrame(rows, SCHEMA)).checkpoint()
    sections = sections_df.where("conv_id = 1").orderBy("section").collect()
    assert len(sections) == 100 and all(
        len(section.audit.replace("I", "")) == 100 for section in sections
    )
    assert re.fullmatch(
        "s?(ua)+",
        "".join(
            message.role[0] for section in sections for message in section.messages
        ),
    )
    monkeypatch.setattr(conversations, "LONG_MESSAGES", len(rows))
    assert tuples(build_repair_report(sections_df)) == report(spark, rows)


def test_repair_preserves_turns_and_full_text_with_conflicting_columns(spark):
    long_text = "word " * 400_000 + "end."
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", long_text),
        (1, 3, "tool", "Why"),
        (1, 4, "user", " "),
    ]
    extra_cols = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "cost", "section", "given", "state", "messages"],
        F.lit("mine"),
    )
    [result] = repair_conversations(
        spark.createDataFrame(rows, SCHEMA).withColumns(extra_cols)
    ).collect()
    assert result[:-1] == (1, 0, 1, 1, 1, 0, 1, 3, 8, "KIKDD")
    assert result.messages == [
        (0, "system", "Be brief."),
        (None, "user", ""),
        (2, "assistant", long_text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert report(spark, []) == []
