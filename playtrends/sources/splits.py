"""Limits on the input split size read by each task."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from playtrends.session import changed_settings

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Plays and counts are about 20 times larger in memory than in Parquet.
MAX_SPLIT_BYTES = 32 * 1024 * 1024

_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_conf_overrides: dict[SparkSession, ExitStack] = {}


@contextmanager
def bounded_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size at ``MAX_SPLIT_BYTES``.

    Use this for actions whose tasks buffer all their input, such as the sort in a partitioned
    write. Contexts may overlap across threads; the last one to exit restores the original setting.
    """
    with _lock:
        if not _active_context_counts[spark]:
            size = min(
                _parse_bytes(spark.conf.get(MAX_PARTITION_BYTES_KEY)), MAX_SPLIT_BYTES
            )
            _conf_overrides[spark] = ExitStack()
            _conf_overrides[spark].enter_context(
                changed_settings(spark, {MAX_PARTITION_BYTES_KEY: str(size)})
            )
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _conf_overrides.pop(spark).close()


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
