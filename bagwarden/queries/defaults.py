"""Default reporting year, audit time and grace period for the built-in queries."""

from datetime import UTC, datetime, timedelta

YEAR = 2024
RUN_TIME = datetime(2025, 1, 1, 8, tzinfo=UTC)
GRACE_PERIOD = timedelta(hours=24)
