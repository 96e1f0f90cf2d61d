"""Broadcasting a join side only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A rate or dimension side below this many rows is shipped to every task;
# above it the join falls back to a shuffle join on its keys.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when the caller has counted ``rows`` within the bound."""
    return F.broadcast(df) if rows <= max_rows else df
