"""Column expressions for cleaning the operational text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Depot assigned to an order when none is given.
DEFAULT_DEPOT = "depot-001"


def norm_status(status: Column) -> Column:
    """Lower-cased, trimmed status; null stays null."""
    return F.lower(F.trim(status))


def depot_or_default(depot_id: Column, empty_is_missing: bool = False) -> Column:
    """The given depot, or the default depot when it is missing (null, or also the empty text)."""
    if empty_is_missing:
        depot_id = F.when(depot_id != "", depot_id)
    return F.coalesce(depot_id, F.lit(DEFAULT_DEPOT))
