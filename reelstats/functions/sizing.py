"""Broadcast only what is proven small.

A side is broadcast when an exact row count (taken on that side, or on a
source it cannot outgrow) is within a bound; otherwise the join stays a
shuffle join, where adaptive execution can still split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound for broadcasting a per-movie lookup (id, title, genres). Titles run
# to a few hundred bytes, so this keeps a broadcast well under ~200 MB.
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_within(
    side: DataFrame, row_count: int, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Mark ``side`` for broadcast when ``row_count`` (an upper bound of its
    rows) is within ``max_rows``; otherwise return it unchanged."""
    return F.broadcast(side) if row_count <= max_rows else side
