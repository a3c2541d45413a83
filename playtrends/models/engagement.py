"""Predict the probability that a play is lean-forward (actively chosen) by source and listener.

The log-odds are a per-source baseline plus a per-listener random effect. There are too many
listeners for a single coefficient vector, so the model is two tables, fitted by aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    try_divide,
    zeroifnull,
)

from playtrends.functions.listening import is_lean_back, is_lean_forward
from playtrends.operators.joins import join_lookup
from playtrends.operators.rows import filter_not_null
from playtrends.session import checkpointed

# Clip the effect: a single Newton step overshoots for listeners with only low-probability outcomes.
_MAX_LISTENER_EFFECT = 4.0


def count_plays_by_style(plays_df: DataFrame) -> DataFrame:
    """Count lean-forward, lean-back and unlabelled plays per listener and source."""
    forward_count = count_if(is_lean_forward())
    back_count = count_if(is_lean_back())
    return plays_df.groupBy("user_id", "stream_source").agg(
        forward_count.alias("forward_streams"),
        back_count.alias("back_streams"),
        (count("*") - forward_count - back_count).alias("unknown_streams"),
    )


@dataclass(frozen=True)
class EngagementModel:
    """Per-source lean-forward rates (``source_rate``) and per-listener effects (``leaning``)."""

    sources: DataFrame
    listeners: DataFrame

    @classmethod
    def fit(cls, plays_df: DataFrame) -> EngagementModel:
        """Fit the model on plays with a known listening style.

        Each listener's effect is estimated from their residual: observed lean-forward plays minus
        those predicted by the source rates. It is shrunk according to the between-listener
        variance, and is zero if listeners differ only by sampling noise.
        """
        forward_count = col("forward_streams")
        labelled_count = forward_count + col("back_streams")
        counts_df = checkpointed(
            count_plays_by_style(plays_df.filter(is_lean_forward() | is_lean_back()))
        )
        smoothed_rate = (F.sum(forward_count) + 1) / (F.sum(labelled_count) + 2)
        sources_df = counts_df.groupBy("stream_source").agg(
            smoothed_rate.alias("source_rate")
        )

        source_rate = col("source_rate")
        with_rates_df = _with_source_rate(
            filter_not_null(counts_df, "user_id"), sources_df
        )
        listener_stats_df = with_rates_df.groupBy("user_id").agg(
            F.sum(forward_count - labelled_count * source_rate).alias("surplus"),
            F.sum(labelled_count * source_rate * (1 - source_rate)).alias(
                "information"
            ),
        )
        variance = _estimate_listener_variance(listener_stats_df)
        effect = col("surplus") * variance / (col("information") * variance + 1)
        clipped_effect = greatest(
            lit(-_MAX_LISTENER_EFFECT), least(effect, lit(_MAX_LISTENER_EFFECT))
        )
        return cls(
            sources_df,
            listener_stats_df.select("user_id", clipped_effect.alias("leaning")),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``forward_probability``. Unseen sources and listeners contribute zero log-odds."""
        with_rates_df = _with_source_rate(df, self.sources)
        log_odds = zeroifnull(_logit(col("source_rate"))) + zeroifnull("leaning")
        probability = (1 / (1 + exp(-log_odds))).alias("forward_probability")
        return with_rates_df.join(self.listeners, "user_id", "left").select(
            *df.columns, probability
        )


def _with_source_rate(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    return join_lookup(df, sources_df, ["stream_source"], "left", null_safe=True)


def _estimate_listener_variance(listener_stats_df: DataFrame) -> float:
    """Estimate the between-listener variance by the method of moments.

    Solves E[surplus^2] = information + variance * information^2, with each listener's effective
    weight bounded by 1.
    """
    information = col("information")
    weight = 1 / (information + 1) ** 2
    excess_variance = F.sum(weight * (col("surplus") ** 2 - information))
    variance = listener_stats_df.agg(
        try_divide(excess_variance, F.sum(weight * information**2))
    ).first()[0]
    return max(variance or 0.0, 0.0)


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))
