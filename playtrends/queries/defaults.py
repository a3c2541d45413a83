"""Default dates and timestamps for queries."""

from __future__ import annotations

from datetime import UTC, date, datetime

REPORT_DATE = date(2017, 12, 14)
# Charts are published at 15:30 UTC the day after the report date; the archive job runs at 16:00.
PUBLISHED_AT = datetime(2017, 12, 15, 15, 30, tzinfo=UTC)
PREVIOUS_RUN_TIME = datetime(2017, 12, 15, 16, 0, tzinfo=UTC)
# The current archive run, one week after the previous run.
RUN_TIME = datetime(2017, 12, 22, 16, 0, tzinfo=UTC)

# The first and last day of the contiguous play history.
FIRST_OBSERVED_DAY = date(2017, 10, 13)
LAST_OBSERVED_DAY = date(2017, 12, 21)
