"""Log summaries of completed jobs. Full details are in each job's output tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

log = logging.getLogger(__name__)


def log_totals(
    title: str, df: DataFrame, group_column: str | None = None, *measures: str
) -> list[dict]:
    """Log and return the row count and sums of ``measures`` by ``group_column``, which should have low cardinality."""
    totals = df.groupBy([group_column] if group_column else []).agg(
        count("*").alias("count"), *(F.sum(name).alias(name) for name in measures)
    )
    summaries = sorted((row.asDict() for row in totals.collect()), key=str)
    for summary in summaries:
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in summary.items()),
        )
    return summaries
