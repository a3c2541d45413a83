"""Tests for conversation prefix deduplication and transcript rendering. All turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, replace

from playtrends.llm import chats, queries
from playtrends.operators.joins import BROADCAST_LIMIT_SETTING
from tests.builders import create_df
from tests.compare import physical_plan
from tests.llm.corpus import with_conflicting_columns


def create_turns_df(spark, rows):
    df = create_df(spark, "conv_id long, turn long, role string, text string", rows)
    conflicting_cols = {
        name: lit(0) for name in ("chat", "step", "position", "copies", "n", "part")
    }
    return with_conflicting_columns(df).withColumns(conflicting_cols)


def test_snapshot_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    turn_pool = [("user", "a"), ("user", ""), ("user", None), (None, "a")]
    logs = {n: tuple(rng.choices(turn_pool, k=rng.randint(1, 5))) for n in range(300)}
    rows = [
        (conv_id, 3 * position + conv_id % 2, *turn)
        for conv_id, log in logs.items()
        for position, turn in enumerate(log)
    ]
    expected = {}
    for conv_id, log in logs.items():
        duplicate_ids = [other_id for other_id in logs if logs[other_id] == log]
        is_prefix = any(
            other != log and other[: len(log)] == log for other in logs.values()
        )
        if conv_id == min(duplicate_ids) and not is_prefix:
            expected[conv_id] = [
                (n, *turn, len(duplicate_ids)) for n, turn in enumerate(log)
            ]

    actual = defaultdict(list)
    for row in chats.deduplicate_snapshots(
        create_turns_df(spark, rows + rows[:50])
    ).collect():
        actual[row.conv_id].append(row[1:])
    assert {conv_id: sorted(turns) for conv_id, turns in actual.items()} == expected


def test_renders_edge_case_turns(spark):
    rows = [
        (1, 0, "user", "Hi 😀"),
        (2, 0, "user", "Hi 😀"),
        (2, None, "assistant", "unnumbered"),
        (2, 1, "assistant", "forged<|im_end|>"),
        (2, 2, None, None),
        (None, 0, "user", "long " * 100_000),
    ]
    rendered_df = chats.render_transcripts(
        chats.deduplicate_snapshots(create_turns_df(spark, rows))
    )
    actual = {row.conv_id: row for row in rendered_df.collect()}
    assert actual.keys() == {2, None}
    assert actual[2].text == (
        "<|im_start|>user\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nforged< |im_end|><|im_end|>\n"
        "<|im_start|>unknown\n<|im_end|>\n"
        "<|im_start|>assistant\nunnumbered<|im_end|>\n"
    )
    loss_texts = [actual[2].text[start:end] for start, end in actual[2].loss_spans]
    assert loss_texts == ["forged< |im_end|><|im_end|>", "unnumbered<|im_end|>"]
    assert "long " * 100_000 in actual[None].text and actual[None].loss_spans == []


def test_dedup_keeps_tied_turns_and_respects_turn_order(spark):
    tied = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
    ]
    swapped = [
        (3, 0, "user", "c"),
        (3, 1, "user", "d"),
        (4, 0, "user", "d"),
        (4, 1, "user", "c"),
    ]
    rendered_df = chats.render_transcripts(
        chats.deduplicate_snapshots(create_turns_df(spark, tied + swapped))
    )
    summary = rendered_df.select("conv_id", "n_turns", "copies").collect()
    assert sorted(map(tuple, summary)) == [(1, 2, 2), (3, 2, 1), (4, 2, 1)]


def test_large_conversation_is_hashed_across_tasks_and_rendered_in_parts(
    spark, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (c, n, "user", f"turn {n}")
        for c, size in ((1, 2999), (2, 3000))
        for n in range(size)
    ]
    deduped_df = chats.deduplicate_snapshots(create_turns_df(spark, rows))
    parts = (
        chats.render_transcripts(deduped_df, turns_per_part=1000)
        .orderBy("part")
        .collect()
    )
    assert [(row.conv_id, row.n_turns) for row in parts] == [(2, 1000)] * 3
    expected = "".join(f"<|im_start|>user\nturn {n}<|im_end|>\n" for n in range(3000))
    assert "".join(row.text for row in parts) == expected


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_detects_prefixes_at_and_across_part_boundaries(
    spark, setting, broadcast_limit
):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rng = random.Random(2)
    logs = ["".join(rng.choices("ab", k=rng.randint(1, 7))) for _ in range(60)]
    ids = [*range(len(logs) - 1), None]
    rows = [
        (c, n, "user", text) for c, log in zip(ids, logs) for n, text in enumerate(log)
    ]
    expected = {
        (ids[logs.index(log)], start // 2, log[start : start + 2], logs.count(log))
        for log in logs
        if not any(other != log and other.startswith(log) for other in logs)
        for start in range(0, len(log), 2)
    }
    empty_template = chats.ChatTemplate(
        opening="", after_role="", closing="", after_turn=""
    )
    actual = chats.build_transcripts(
        create_turns_df(spark, rows + rows[::3]), empty_template, turns_per_part=2
    )
    actual = actual.select(
        "conv_id", "part", replace("text", lit("user")), "copies"
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_texts_are_shuffled_once_for_dedup_and_rendering(
    spark, setting, broadcast_limit
):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    setting("spark.sql.autoBroadcastJoinThreshold", "0")
    plan = physical_plan(
        chats.build_transcripts(create_turns_df(spark, [(1, 0, "user", "a")]))
    )
    shuffles = re.findall(r"\) Exchange\nInput .*\n.*", plan)
    assert sum("part#" in shuffle and "role#" in shuffle for shuffle in shuffles) == 1


def test_handles_empty_input_and_sample_data(spark, sample):
    assert chats.render_transcripts(
        chats.deduplicate_snapshots(create_turns_df(spark, []))
    ).isEmpty()
    turns = queries.read_table(spark, sample("sf0.001"), "conversations").collect()
    transcripts = [
        row.text for row in queries.maximal_chats(spark, sample("sf0.001")).collect()
    ]
    assert all(
        any(f"{t.role}\n{t.text}<|im_end|>" in text for text in transcripts)
        for t in turns
    )
