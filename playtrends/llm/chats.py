"""Build one transcript per conversation from chat logs that store a snapshot after every turn."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    dense_rank,
    explode,
    floor,
    length,
    lit,
    rank,
    replace,
    row_number,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    zeroifnull,
)

from playtrends.llm.frames import with_prefix_sums
from playtrends.operators.joins import Lookup, join_lookup
from playtrends.operators.rows import sum_by
from playtrends.session import checkpointed

TURNS_PER_PART = 1024

_PART_KEYS = ["chat", "part"]
# A rolling hash consists of a turn count and two sums of per-turn hashes.
_HASH_COLUMNS = ["turns", "high", "low"]
_HASH_LANE_DIGITS = 15


@dataclasses.dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering chat turns. Defaults to the ChatML format.

    A turn is rendered as ``opening``, role, ``after_role``, text, ``closing`` and ``after_turn``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def defused(self, text: Column) -> Column:
        """Escape each turn marker in ``text`` by inserting a space, to prevent turn injection."""
        for marker in (self.opening, self.closing):
            if len(marker) > 1:
                text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def build_transcripts(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Combine ``deduplicate_snapshots`` and ``render_transcripts`` with one shuffle of the text."""
    return _apply_chat_template(_drop_prefix_chats(turns, turns_per_part), template)


def deduplicate_snapshots(turns: DataFrame) -> DataFrame:
    """Return the turns of each distinct conversation that is not a prefix of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has ``conv_id``, a
    contiguous ``position``, ``role``, ``text`` and ``copies``, the number of identical
    conversations, of which the one with the smallest id is kept. All diverging branches are kept.

    Prefixes are matched by a rolling hash: the cumulative sum of a 120-bit hash of each turn's
    position, role and text. The sum carries across tasks, so conversations can be of any length.
    Text is shuffled only after the hashes have determined which conversations to keep.

    Roles and full texts are compared exactly, and null is distinct from empty. Turn numbers are
    used only for ordering, with nulls last. Duplicate rows count once. Distinct rows that share a
    turn number all count, and are ordered deterministically by content. Rows with a null id form
    one conversation. Empty input returns no rows, and other columns are ignored.
    """
    deduplicated = _drop_prefix_chats(turns, TURNS_PER_PART)
    return deduplicated.select("chat.conv_id", "position", "role", "text", "copies")


def render_transcripts(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the output of ``deduplicate_snapshots`` as one ``text`` per ``conv_id`` and ``part``.

    Conversations longer than ``turns_per_part`` turns are split into multiple parts. ``loss_spans``
    holds the half-open code point ranges covering the trained role's texts and closing markers.
    A null role is rendered as the template's unknown role, and null text as an empty string.
    """
    part = floor(col("position") / turns_per_part)
    return _apply_chat_template(
        turns.withColumns({"chat": _chat_key(), "part": part}), template
    )


def _chat_key() -> Column:
    """Build a null-safe conversation join key that sorts null ids last."""
    return struct(col("conv_id").isNull().alias("unnamed"), "conv_id").alias("chat")


def _turn_key() -> Column:
    """Build the key used to sort and deduplicate turns within a conversation."""
    field_hashes = (
        coalesce(sha2(col(c).cast("string"), 256), lit("")) for c in ("role", "text")
    )
    content_hash = unhex(sha2(concat_ws(":", *field_hashes), 256).substr(1, 32)).alias(
        "content"
    )
    return struct(col("turn").isNull().alias("unnumbered"), "turn", content_hash).alias(
        "step"
    )


def _drop_prefix_chats(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Drop duplicate and prefix chats, and partition the remaining turns by chat and part."""
    turns_with_parts = _assign_parts(
        turns.select("conv_id", "turn", "role", "text"), turns_per_part
    )
    maximal = _find_maximal_chats(
        _with_turn_positions(
            turns_with_parts.select(*_PART_KEYS, _turn_key()),
            col("step"),
            turns_per_part,
        )
    )
    parts = explode(sequence(lit(0), floor((col("turns") - 1) / turns_per_part)))
    lookup = Lookup.of(maximal.select("chat.conv_id", parts.alias("part"), "copies"))
    retained_parts = lookup.rows.select(_chat_key(), "part", "copies")
    # A broadcast join drops snapshots before the shuffle; any other join does that shuffle itself.
    retained_turns = turns_with_parts.join(
        broadcast(retained_parts) if lookup.small else retained_parts, _PART_KEYS
    )
    return _with_turn_positions(
        retained_turns.repartition(*_PART_KEYS), _turn_key(), turns_per_part
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn to a ``part``. Only conversations too long for one part are shuffled."""
    long_chats = turns.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    with_counts = join_lookup(turns, long_chats, ["conv_id"], "left", null_safe=True)
    columns = [_chat_key(), "turn", "role", "text"]
    is_short = col("count").isNull()
    short_chat_turns = with_counts.filter(is_short).select(
        *columns, lit(0).alias("part")
    )
    long_chat_turns = (
        with_counts.filter(~is_short)
        .select(*columns, _turn_key())
        .dropDuplicates(["chat", "step"])
    )

    partitioned_keys = long_chat_turns.select("chat", "step").repartitionByRange(
        "chat", "step"
    )
    partitioned_keys = checkpointed(
        partitioned_keys.withColumn("range", spark_partition_id())
    )
    indexed_keys = with_prefix_sums(
        partitioned_keys, ["chat"], "range", ["step"], {"n": lit(1)}
    )
    parts = indexed_keys.select(
        "chat", "step", floor(col("n") / turns_per_part).alias("part")
    )
    return short_chat_turns.unionByName(
        long_chat_turns.join(parts, ["chat", "step"]).drop("step")
    )


def _with_turn_positions(
    turns: DataFrame, turn_key: Column, turns_per_part: int
) -> DataFrame:
    """Deduplicate turns by ``turn_key`` and add each turn's ``position`` in its conversation."""
    window = Window.partitionBy(*_PART_KEYS).orderBy("step")
    position = col("part") * turns_per_part + dense_rank().over(window) - 1
    is_duplicate = row_number().over(window) > rank().over(window)
    ranked = turns.withColumn("step", turn_key).withColumns(
        {"position": position, "repeated": is_duplicate}
    )
    return ranked.filter(~col("repeated"))


def _find_maximal_chats(turn_keys: DataFrame) -> DataFrame:
    """Return each distinct, non-prefix ``chat`` with its ``turns`` and ``copies`` counts."""
    digest = sha2(concat_ws(":", "position", F.hex("step.content")), 256)
    high, low = (
        conv(digest.substr(start, _HASH_LANE_DIGITS), 16, 10).cast("decimal(20)")
        for start in (1, 1 + _HASH_LANE_DIGITS)
    )
    turn_hashes = turn_keys.withColumns(dict(zip(_HASH_COLUMNS, (lit(1), high, low))))
    part_hashes = sum_by(turn_hashes, _PART_KEYS, _HASH_COLUMNS)

    def sum_preceding(window: WindowSpec) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return struct(
            *(F.sum(name).over(preceding).alias(name) for name in _HASH_COLUMNS)
        )

    across_parts = sum_preceding(Window.partitionBy("chat").orderBy("part")).alias(
        "across"
    )
    within_part = sum_preceding(Window.partitionBy(*_PART_KEYS).orderBy("step")).alias(
        "within"
    )
    part_offsets = part_hashes.select(*_PART_KEYS, across_parts).filter("part > 0")
    prefixes = turn_hashes.select(*_PART_KEYS, within_part).join(
        part_offsets, _PART_KEYS, "left"
    )
    prefix_sums = (
        zeroifnull(f"across.{name}") + zeroifnull(f"within.{name}")
        for name in _HASH_COLUMNS
    )
    # Hashes of all proper prefixes. distinct() deduplicates those shared between conversations.
    prefix_hashes = prefixes.select(*prefix_sums).toDF(*_HASH_COLUMNS).distinct()

    chat_hashes = sum_by(part_hashes, ["chat"], _HASH_COLUMNS)
    unique_chats = chat_hashes.groupBy(*_HASH_COLUMNS).agg(
        F.min("chat").alias("chat"), count("*").alias("copies")
    )
    return unique_chats.join(prefix_hashes, _HASH_COLUMNS, "left_anti")


def _apply_chat_template(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    role = template.defused(coalesce("role", lit(template.unknown_role)))
    header = concat(lit(template.opening), role, lit(template.after_role))
    body = concat(template.defused(coalesce("text", lit(""))), lit(template.closing))
    rendered = turns.withColumns({"head": header, "body": body})

    running_window = Window.partitionBy(*_PART_KEYS).orderBy("position")
    separator_len = len(template.after_turn)
    end = (
        F.sum(length("head") + length("body") + separator_len).over(running_window)
        - separator_len
    )
    span = struct((end - length("body")).alias("start"), end.alias("end"))
    with_spans = rendered.withColumn(
        "span", when(col("role") == template.trained_role, span)
    )

    turn = struct(
        "position", concat("head", "body", lit(template.after_turn)).alias("text")
    )
    aggregations = {
        "n_turns": count("*"),
        "copies": F.max("copies"),
        "text": array_join(sort_array(collect_list(turn))["text"], ""),
        "loss_spans": sort_array(collect_list("span")),
    }
    parts = with_spans.groupBy(*_PART_KEYS).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return parts.select("chat.conv_id", "part", *aggregations)
