"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (sites, plants, site codes) up to this many rows are
# broadcast; beyond it the join falls back to a shuffle join.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count is an action, so call this on dimension tables (a Parquet
    count reads only footers), not on derived large frames.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
