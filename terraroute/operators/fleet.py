"""Fleet operators: unnesting fleet files, the fleet table, registry checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terraroute.functions.ranking import global_positions
from terraroute.functions.text import norm_status

FIGURES = ["model", "speed_mps", "capacity_kg", "range_km"]


def fleet_scan(barns: DataFrame) -> DataFrame:
    """One row per listed drone, with its position in its file (from 0).

    Null lists give no rows; a drone listed twice gives two rows.
    """
    e = barns.select("manifest_id", F.posexplode("drones").alias("position", "d"))
    return e.select("manifest_id", F.col("position").cast("int").alias("position"),
                    F.col("d.id").alias("drone_id"), F.col("d.model").alias("model"),
                    F.col("d.speed_mps").alias("speed_mps"),
                    F.col("d.capacity_kg").alias("capacity_kg"),
                    F.col("d.range_km").alias("range_km"))


def load_fleet(barns: DataFrame) -> DataFrame:
    """One row per drone id from all fleet files.

    Listings are ordered by (manifest_id, position); a drone's figures come
    from its first listing and ``pos`` ranks first listings from 0. ``conflict``
    is true when another listing differs in model, speed, capacity or range
    (nulls equal each other).
    """
    listed = fleet_scan(barns).where(F.col("drone_id").isNotNull())
    first = F.min(F.struct("manifest_id", "position", *FIGURES)).alias("first")
    per = listed.groupBy("drone_id").agg(
        first, F.countDistinct(F.struct(*FIGURES)).alias("variants"))
    per = per.select("drone_id", F.col("first.manifest_id").alias("manifest_id"),
                     F.col("first.position").alias("position"),
                     *[F.col(f"first.{f}").alias(f) for f in FIGURES],
                     (F.col("variants") > 1).alias("conflict"))
    ranked = global_positions(per, ["manifest_id", "position", "drone_id"])
    return ranked.select("pos", "drone_id", *FIGURES, "conflict")


def assign_drones(deliveries: DataFrame, fleet: DataFrame) -> DataFrame:
    """Pair the i-th delivery with the i-th fleet drone (an equi-join on pos);
    extras on either side are left out."""
    return (deliveries.select("pos", "order_id")
            .join(fleet.select("pos", "drone_id", "speed_mps"), "pos")
            .select("pos", "order_id", "drone_id", "speed_mps"))


def reconcile_fleet_registry(barns: DataFrame, drones: DataFrame) -> DataFrame:
    """Drones in a fleet file but not registered, registered but in no fleet
    file, or listed with conflicting figures."""
    listed = fleet_scan(barns).where(F.col("drone_id").isNotNull()).select("drone_id").distinct()
    registered = drones.select("drone_id").distinct()
    not_registered = listed.join(registered, "drone_id", "left_anti").withColumn(
        "problem", F.lit("not_registered"))
    not_in_fleet = registered.join(listed, "drone_id", "left_anti").withColumn(
        "problem", F.lit("not_in_fleet"))
    conflict = (load_fleet(barns).where(F.col("conflict")).select("drone_id")
                .withColumn("problem", F.lit("conflict")))
    return not_registered.unionByName(not_in_fleet).unionByName(conflict)


def stale_drones(drones: DataFrame, as_of: dt.datetime, max_age_hours: float = 24.0) -> DataFrame:
    """Registered drones with no heartbeat or one older than the cutoff,
    leaving out drones that are offline or in maintenance."""
    s = norm_status(F.col("status"))
    cutoff = F.lit(as_of - dt.timedelta(hours=max_age_hours))
    micros = (F.unix_micros(F.lit(as_of).cast("timestamp"))
              - F.unix_micros(F.col("last_heartbeat").cast("timestamp")))
    stale = F.col("last_heartbeat").isNull() | (F.col("last_heartbeat") < cutoff)
    parked = F.coalesce(s.isin("offline", "maintenance"), F.lit(False))
    return (drones.where(stale & ~parked)
            .select("drone_id", "depot_id", s.alias("status_norm"),
                    (micros / F.lit(3_600_000_000.0)).alias("age_hours")))


def fleet_capacity_by_depot(drones: DataFrame, barns: DataFrame) -> DataFrame:
    """Registered drones per depot and normalised status, with their summed
    payload and longest range from the fleet files."""
    fleet = load_fleet(barns).select("drone_id", "capacity_kg", "range_km")
    return (drones.join(fleet, "drone_id", "left")
            .groupBy("depot_id", norm_status(F.col("status")).alias("status_norm"))
            .agg(F.count(F.lit(1)).alias("drones"), F.sum("capacity_kg").alias("capacity_kg"),
                 F.max("range_km").alias("max_range_km")))
