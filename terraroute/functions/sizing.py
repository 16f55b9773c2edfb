"""Size checks that decide when a side of a join may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a per-raster (or per-depot, per-source) side table
# may have before joins against it fall back to a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_bounded(side: DataFrame, bound: DataFrame,
                         limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``side`` when ``bound`` (a table with at least as many rows,
    such as the raster meta table for a per-raster aggregate) is small.

    Counting ``bound`` is cheap for small tables and avoids evaluating
    ``side``. Beyond the limit the plain DataFrame is returned and Spark plans a
    shuffle join, with AQE free to split skewed partitions.
    """
    if bound.count() <= limit:
        return F.broadcast(side)
    return side
