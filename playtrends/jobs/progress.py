"""Batched backfills with progress tracking, so a restart can skip completed days."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from itertools import batched

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from playtrends.operators.partitions import with_load_timestamp
from playtrends.sources.schemas import DATE, LONG, TIMESTAMP, columns
from playtrends.sources.tables import Table

logger = logging.getLogger(__name__)

PROGRESS_SCHEMA = columns(day=DATE, step=LONG, load_datetime=TIMESTAMP)


def get_progress_table(spark: SparkSession, path: str) -> Table:
    """Return the progress table, which has one row per completed rebuild of a day."""
    return Table(spark, path, PROGRESS_SCHEMA)


def rebuild_in_steps(
    days: Sequence[date],
    rebuild: Callable[[Sequence[date]], object],
    days_per_step: int,
    progress: Table,
    run_time: datetime,
) -> None:
    """Call ``rebuild`` on successive batches of ``days``, recording each batch on completion.

    Step numbers continue from the last recorded step. A failure between rebuilding a batch and
    recording it reruns only that batch, so ``rebuild`` must be idempotent.
    """
    last_step = progress.ensure().read().agg(F.max("step")).first()[0] or 0
    for step, batch in enumerate(batched(days, days_per_step), start=last_step + 1):
        logger.info(
            "Step %d: rebuilding %d days, %s to %s",
            step,
            len(batch),
            batch[0],
            batch[-1],
        )
        rebuild(batch)
        completed_df = progress.spark.range(1, numPartitions=1).select(
            explode(lit(list(batch))).alias("day"), lit(step).alias("step")
        )
        progress.append(with_load_timestamp(completed_df, run_time))
