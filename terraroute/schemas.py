"""Table schemas shared by the sources, operators and jobs."""

from __future__ import annotations

from pyspark.sql import types as T

PLACE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

ORDER_COLUMNS = [
    "order_id", "customer_id", "store_name", "pickup_lat", "pickup_lon",
    "dropoff_lat", "dropoff_lon", "depot_id", "created_at", "status",
]

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("pickup_lat", T.DoubleType()),
    T.StructField("pickup_lon", T.DoubleType()),
    T.StructField("dropoff_lat", T.DoubleType()),
    T.StructField("dropoff_lon", T.DoubleType()),
    T.StructField("depot_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])

DEPOTS = T.StructType([
    T.StructField("depot_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

DRONES = T.StructType([
    T.StructField("drone_id", T.StringType()),
    T.StructField("depot_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("last_heartbeat", T.TimestampNTZType()),
])

LOG_COLUMNS = [
    "flight_id", "drone_id", "leg_type", "start_lat", "start_lon", "end_lat",
    "end_lon", "cost", "path_length", "duration_seconds", "timestamp", "log_date",
]

DELIVERY_LOGS = T.StructType([
    T.StructField("flight_id", T.StringType()),
    T.StructField("drone_id", T.StringType()),
    T.StructField("leg_type", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lon", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lon", T.DoubleType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("path_length", T.IntegerType()),
    T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("log_date", T.DateType()),
])

ORDER_SUBMISSIONS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("pickup_lat", T.DoubleType()),
    T.StructField("pickup_lon", T.DoubleType()),
    T.StructField("dropoff_lat", T.DoubleType()),
    T.StructField("dropoff_lon", T.DoubleType()),
    T.StructField("depot_id", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

TERRAIN_META = T.StructType([
    T.StructField("raster_id", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("x0", T.DoubleType()),
    T.StructField("dx", T.DoubleType()),
    T.StructField("rx", T.DoubleType()),
    T.StructField("y0", T.DoubleType()),
    T.StructField("ry", T.DoubleType()),
    T.StructField("dy", T.DoubleType()),
    T.StructField("crs", T.StringType()),
    T.StructField("nodata", T.DoubleType()),
])

TERRAIN_CELLS = T.StructType([
    T.StructField("raster_id", T.StringType()),
    T.StructField("r", T.IntegerType()),
    T.StructField("c", T.IntegerType()),
    T.StructField("value", T.FloatType()),
])

FLEET_DRONE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("speed_mps", T.DoubleType()),
    T.StructField("capacity_kg", T.DoubleType()),
    T.StructField("range_km", T.DoubleType()),
])

BARN_MANIFESTS = T.StructType([
    T.StructField("manifest_id", T.StringType()),
    T.StructField("drones", T.ArrayType(FLEET_DRONE)),
])

DELIVERY = T.StructType([
    T.StructField("pickup", PLACE),
    T.StructField("dropoff", PLACE),
])

DELIVERY_MANIFESTS = T.StructType([
    T.StructField("manifest_id", T.StringType()),
    T.StructField("deliveries", T.ArrayType(DELIVERY)),
])

PATH_DOCUMENTS = T.StructType([
    T.StructField("doc_path", T.StringType()),
    T.StructField("path", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("transform", T.ArrayType(T.DoubleType())),
])

# Schemas of the raw tables, by table name, for reads that must not infer.
TABLES = {
    "delivery_orders": ORDERS,
    "depots": DEPOTS,
    "drones": DRONES,
    "delivery_logs": DELIVERY_LOGS,
    "order_submissions": ORDER_SUBMISSIONS,
    "terrain_meta": TERRAIN_META,
    "terrain_cells": TERRAIN_CELLS,
    "barn_manifests": BARN_MANIFESTS,
    "delivery_manifests": DELIVERY_MANIFESTS,
    "path_documents": PATH_DOCUMENTS,
}
