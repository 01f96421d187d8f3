"""Joins against a dimension whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000


def lookup_join(facts: DataFrame, dim: DataFrame, on: list[str], how: str = "left",
                max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``facts`` to ``dim``, broadcasting ``dim`` only when it is proven small.

    The dimension is counted first (it is an aggregate, so the count is
    cheap).  Above the bound the join stays a shuffle join, where adaptive
    execution splits skewed fact keys.
    """
    rows = dim.count()
    side = F.broadcast(dim) if rows <= max_broadcast_rows else dim
    return facts.join(side, on, how)
