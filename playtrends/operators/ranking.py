"""Ranks and velocity scores, computed without sorting a whole market in one task.

A window partitioned by market would shuffle all of its tracks to a single task, and the global
market contains every track. Rank depends only on play count, and most tracks are tied, so the
windows run over *tiers* instead: a market's distinct counts with their frequency (``entries``).
The result is then joined back to the tracks. N plays yield at most about sqrt(2N) distinct counts,
or N^(2/3) distinct pairs of counts, regardless of the number of tracks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, count, desc_nulls_last, least, sqrt, when

from playtrends.functions.scores import clamp_score, damped_rank_move
from playtrends.operators.joins import join_lookup
from playtrends.session import checkpointed

WEEKLY_STREAMS = ("streams_tw", "streams_lw")
RANK_COLUMNS = ("rank_tw", "rank_lw", "rank_change", "rank_adj_score")


@dataclass(frozen=True)
class ChartSize:
    """Rank limits: ``top_n`` for inclusion in a chart and ``rank_cap`` for scoring rank moves."""

    top_n: int = 2000
    rank_cap: int = 5000


FULL_CHART = ChartSize()


def rank_tiers(
    df: DataFrame, market_keys: Sequence[str], rank_columns: Mapping[str, str]
) -> DataFrame:
    """Rank each market's tiers; ``rank_columns`` maps each output column to its count column.

    Counts are sorted descending with nulls last. As in SQL ``RANK``, ties share a rank and leave
    a gap after it.
    """
    tiers = df.groupBy(*market_keys, *rank_columns.values()).agg(
        count("*").alias("entries")
    )

    def rank_by(count_column: str) -> Column:
        rank_window = Window.partitionBy(*market_keys).orderBy(
            desc_nulls_last(count_column)
        )
        cumulative_entries = F.sum("entries").over(rank_window)
        tied_entries = F.sum("entries").over(
            rank_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        return cumulative_entries - tied_entries + 1

    return tiers.withColumns(
        {name: rank_by(column) for name, column in rank_columns.items()}
    )


def join_tiers(
    df: DataFrame,
    tiers: DataFrame,
    market_keys: Sequence[str],
    count_columns: Sequence[str],
) -> DataFrame:
    """Join each row to its tier, dropping rows whose tier was filtered out.

    This reads ``df`` a second time, so callers should checkpoint it first.
    """
    return join_lookup(
        df, tiers.drop("entries"), [*market_keys, *count_columns], null_safe=True
    )


def rank_periods(wide: DataFrame, market_keys: Sequence[str]) -> DataFrame:
    """Return each market's tiers with ``rank_tw`` and ``rank_lw``; null counts tie for last."""
    return rank_tiers(
        wide, market_keys, dict(zip(("rank_tw", "rank_lw"), WEEKLY_STREAMS))
    )


def with_velocity_score(
    tiers: DataFrame, market_keys: Sequence[str], rank_cap: int
) -> DataFrame:
    """Add ``rank_adj_score``, the standardised rank move weighted towards the top ranks.

    The score is the z-score of the damped move across all of the market's entries, divided by
    ``asinh`` of the better rank. It is null when all moves in the market are equal.
    """
    market_window = Window.partitionBy(*market_keys)
    entries = col("entries")
    move = col("_move")
    deviation = col("_excess")
    total_entries = F.sum(entries).over(market_window)
    centred = tiers.withColumn("_move", damped_rank_move(rank_cap)).withColumn(
        "_excess", move - F.sum(entries * move).over(market_window) / total_entries
    )
    has_variance = F.min(move).over(market_window) < F.max(move).over(market_window)
    stddev = sqrt(
        F.sum(entries * deviation * deviation).over(market_window) / (total_entries - 1)
    )
    score = when(has_variance, deviation / stddev / asinh(least("rank_tw", "rank_lw")))
    scored = centred.withColumn("_score", score)
    return scored.select(
        *tiers.columns, clamp_score(col("_score")).alias("rank_adj_score")
    )


def filter_top_ranks(ranked: DataFrame, top_n: int) -> DataFrame:
    """Keep rows with ``rank_tw`` up to ``top_n``. Ties can yield more than ``top_n`` entries."""
    return ranked.filter(col("rank_tw") <= top_n)


def with_rank_change(ranked: DataFrame) -> DataFrame:
    """Add ``rank_change``, positive when the rank improves.

    Both ``rank_change`` and ``rank_lw`` are set to null for new entries.
    """
    previous_rank = when(col("streams_lw").isNotNull(), col("rank_lw"))
    return ranked.withColumns(
        {"rank_change": previous_rank - col("rank_tw"), "rank_lw": previous_rank}
    )


def rank_chart(
    wide: DataFrame, market_keys: Sequence[str], size: ChartSize = FULL_CHART
) -> DataFrame:
    """Build each market's chart from rows with ``streams_tw`` and ``streams_lw``.

    Scores are computed before the top-N filter and before ``rank_lw`` is nulled for new entries,
    so neither step affects them.
    """
    wide = checkpointed(wide)
    scored = with_velocity_score(
        rank_periods(wide, market_keys), market_keys, size.rank_cap
    )
    top_tiers = with_rank_change(filter_top_ranks(scored, size.top_n))
    return join_tiers(wide, top_tiers, market_keys, WEEKLY_STREAMS)
