"""Where every drone was last seen, kept while leg records stream in.

Each batch appends its newest place of each drone to a table, and readers take
the newest of these. So late records never replace a newer place, and a batch
that runs again after a restart changes nothing. From time to time the table is
rewritten to one row per drone, so it stays as small as the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terraroute import schemas
from terraroute.plans import rewrites
from terraroute.session import scratch_path
from terraroute.sources.tables import table_path
from terraroute.streaming.intake import _stream

PLACES = ["drone_id", "flight_id", "leg_type", "last_seen", "lat", "lon"]
BATCHES_PER_REWRITE = 100


def leg_ends(logs: DataFrame) -> DataFrame:
    """The end of each logged leg as a place of its drone; legs without a full end point are left out."""
    known = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    return logs.where(known("end_lat") & known("end_lon")).select(
        "drone_id", "flight_id", "leg_type", F.col("timestamp").alias("last_seen"), F.col("end_lat").alias("lat"), F.col("end_lon").alias("lon"))


def newest_places(places: DataFrame) -> DataFrame:
    """One row per drone: the place with the greatest time, then leg type, then flight id."""
    newest = F.max(F.struct("last_seen", "leg_type", "flight_id", "lat", "lon")).alias("p")
    return places.groupBy("drone_id").agg(newest).select("drone_id", "p.*").select(*PLACES)


def current_places(spark: SparkSession, path: str) -> DataFrame:
    """The fleet map as of now, also while a stream is writing it."""
    rewrites.recover(spark, path)
    return newest_places(spark.read.parquet(path))


def run_fleet_map(spark: SparkSession, source: str, path: str, checkpoint: str) -> None:
    """Take every available leg record into the places at ``path``, then stop."""
    places = newest_places(leg_ends(spark.createDataFrame([], schemas.DELIVERY_LOGS)))
    places.write.mode("append").parquet(path)

    def take(batch: DataFrame, number: int) -> None:
        newest_places(leg_ends(batch)).write.mode("append").parquet(path)
        if (number + 1) % BATCHES_PER_REWRITE == 0:
            rewrites.rewrite_table(spark, path, places.schema, newest_places)

    query = (_stream(spark, source, schemas.DELIVERY_LOGS).writeStream.foreachBatch(take)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def track_fleet_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the leg log into a fleet map and return it: one row per drone."""
    work = scratch_path(spark, "fleet-map")
    run_fleet_map(spark, table_path(data_dir, "delivery_logs"), f"{work}/places", f"{work}/checkpoint")
    return current_places(spark, f"{work}/places")
