"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest planner size estimate that is broadcast at once (Spark's own default
# threshold).  The estimate starts from file sizes and never grows through
# filters, projections or aggregations, and multiplies through joins, so below
# this value the side is small whatever its row count.
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024
_BYTES_KEY = "ledgerline.broadcast.maxEstimatedBytes"
# Counted sizes are no guesses, so more is allowed for them: about half a million workbooks.
COUNTED_BROADCAST_BYTES = 64 * 1024 * 1024
# What the numbers of a summary's row take.
SUMMARY_ROW_BYTES = 80


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (an upper bound for scans, filters and aggregates)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast when the planner's estimate proves it small.

    Planning starts no job.  Other sides are joined by shuffle, where adaptive
    execution broadcasts them after all if they turn out small, and splits skewed keys.
    """
    limit = df.sparkSession.conf.get(_BYTES_KEY, None)
    return F.broadcast(df) if estimated_bytes(df) <= int(limit or DEFAULT_BROADCAST_BYTES) else df


def broadcast_summary(summary: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``broadcast_if_small`` for a summary of ``rows`` with one row per text ``key`` and a few numbers.

    The planner takes a summary to be as large as what it sums up, and a join by shuffle would move all
    those rows.  So where its estimate is too large, one scan of the key column counts the keys.
    """
    limit = summary.sparkSession.conf.get(_BYTES_KEY, None)
    if estimated_bytes(summary) <= int(limit or DEFAULT_BROADCAST_BYTES):
        return F.broadcast(summary)
    found = rows.agg(F.approx_count_distinct(key).alias("keys"), F.max(F.octet_length(key)).alias("longest")).first()
    counted = found["keys"] * ((found["longest"] or 0) + SUMMARY_ROW_BYTES)
    return F.broadcast(summary) if counted <= int(limit or COUNTED_BROADCAST_BYTES) else summary


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is fixed by construction (a parameter list, a calendar)."""
    return F.broadcast(df)
