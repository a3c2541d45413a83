"""Column expressions for ratios and the velocity score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, least, lit, signum, try_divide, when


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null for a zero denominator and normalizing -0.0 (``0 / -3``) to 0.0."""
    return try_divide(numerator, denominator) + 0.0


def damped_rank_move(rank_cap: int) -> Column:
    """Return the week-over-week rank gain, scaled with asinh to damp large changes.

    Ranks are capped at ``rank_cap``, so changes within the long tail are ignored.
    """
    cap = lit(rank_cap)
    rank_gain = least("rank_lw", cap) - least("rank_tw", cap)
    # Spark's asinh loses precision on negative inputs; asinh is odd, so use sign(x) * asinh(|x|).
    return signum(rank_gain) * asinh(F.abs(rank_gain))


def clamp_score(score: Column) -> Column:
    """Cap the score at 0 if streams fell or rank worsened, since a slow decline is not trending."""
    has_declined = (col("streams_tw") < col("streams_lw")) | (
        col("rank_tw") > col("rank_lw")
    )
    return when(has_declined & (score > 0), 0.0).otherwise(score)
