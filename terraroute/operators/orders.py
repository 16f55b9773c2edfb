"""Order operators: selection, reshaping, reporting, intake and updates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terraroute.functions.ranking import global_positions
from terraroute.operators import terrain as T
from terraroute.functions.text import DEFAULT_DEPOT, depot_or_default, norm_status
from terraroute.schemas import ORDER_COLUMNS

PENDING, DELIVERED = "pending", "delivered"


def pending_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'pending' (case and spaces matter)."""
    return orders.where(F.col("status") == PENDING).select(*ORDER_COLUMNS)


def latest_orders(orders: DataFrame, k: int = 5) -> DataFrame:
    """The k newest orders, ties by order_id, with rank 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject);
    the rank window then runs over the k rows only.
    """
    top = orders.orderBy(F.col("created_at").desc(), F.col("order_id").asc()).limit(k)
    w = Window.orderBy(F.col("created_at").desc(), F.col("order_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *ORDER_COLUMNS)


def orders_to_deliveries(orders: DataFrame) -> DataFrame:
    """Pending orders as deliveries with a position by (created_at, order_id).

    The pickup is named after the store, the drop-off after the customer.
    """
    p = pending_orders(orders)
    p = global_positions(p, ["created_at", "order_id"])
    return p.select(
        "pos", "order_id",
        F.struct(F.col("store_name").alias("name"), F.col("pickup_lat").alias("lat"),
                 F.col("pickup_lon").alias("lon")).alias("pickup"),
        F.struct(F.col("customer_id").alias("name"), F.col("dropoff_lat").alias("lat"),
                 F.col("dropoff_lon").alias("lon")).alias("dropoff"))


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per raw status with its normalised form alongside."""
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
            .select("status", norm_status(F.col("status")).alias("status_norm"), "orders"))


def depot_order_load(orders: DataFrame) -> DataFrame:
    """Orders per depot (default applied) and day, split by normalised status."""
    s = norm_status(F.col("status"))
    return (orders.select(depot_or_default(F.col("depot_id")).alias("depot_id"),
                          F.to_date("created_at").alias("day"), s.alias("s"))
            .groupBy("depot_id", "day")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("s") == PENDING, 1)).alias("pending"),
                 F.count(F.when(F.col("s") == DELIVERED, 1)).alias("delivered"),
                 F.count(F.when(F.col("s").isNull() | ~F.col("s").isin(PENDING, DELIVERED), 1))
                 .alias("other")))


def store_order_ranking(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest stores by order count (name trimmed of spaces), with their
    share of all orders. The total is one number, so it is computed first and
    used as a literal rather than through a global window."""
    total = orders.count()
    per = (orders.where(F.col("store_name").isNotNull())
           .groupBy(F.trim(F.col("store_name")).alias("store_name"))
           .agg(F.count(F.lit(1)).alias("orders")))
    top = per.orderBy(F.col("orders").desc(), F.col("store_name").asc()).limit(k)
    w = Window.orderBy(F.col("orders").desc(), F.col("store_name").asc())
    share = F.col("orders") / F.lit(total) if total else F.lit(None).cast("double")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "store_name",
                      "orders", share.alias("share"))


def _hours_before(as_of: dt.datetime, ts: Column) -> Column:
    micros = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(ts.cast("timestamp"))
    return micros / F.lit(3_600_000_000.0)


def pending_backlog_age_quantiles(orders: DataFrame, as_of: dt.datetime,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate waiting-time quantiles (hours) of pending orders per depot.

    ``percentile_approx`` with accuracy A has rank error at most 1/A of the
    group's count; the default keeps it far below 1%.
    """
    p = pending_orders(orders).select(
        depot_or_default(F.col("depot_id")).alias("depot_id"),
        _hours_before(as_of, F.col("created_at")).alias("age"))
    q = F.percentile_approx("age", [0.5, 0.9, 0.99], accuracy)
    return (p.groupBy("depot_id").agg(F.count(F.lit(1)).alias("pending"), q.alias("q"))
            .select("depot_id", "pending", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_daily_customers(orders: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Orders (exact) and distinct customers (HyperLogLog++) per day.

    With rsd = 0.02 a 95% interval is about +/-4%, inside the 5% target.
    """
    key = F.upper(F.trim(F.col("customer_id")))
    return (orders.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct(key, rsd).alias("customers")))


def _usable(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def rasters_containing(points: DataFrame, meta: DataFrame, lat: str, lon: str,
                       out: str, key: str = "order_id") -> DataFrame:
    """Add ``out`` = number of rasters whose grid contains (lat, lon).

    ``key`` must identify a row of ``points``: the per-point counts are
    computed apart (an equi-join on coarse squares, see
    ``terrain.locate_points``) and joined back on it. A generated row id would
    not do, since the two sides may number the rows differently.
    """
    hits = (T.locate_points(points.select(key, lat, lon), lat, lon, meta)
            .groupBy(key).agg(F.count(F.lit(1)).alias(out)))
    return (points.join(hits, key, "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("long")))


def validate_orders(orders: DataFrame, meta: DataFrame, depots: DataFrame) -> DataFrame:
    """Orders annotated with the first failing check, or NULL when clean.

    Checks in order: 'bad_status' (not exactly pending or delivered),
    'missing_coordinate' (a coordinate null or NaN), 'off_raster' (pickup or
    drop-off cell on no raster), 'unknown_depot' (a depot_id not in depots).
    """
    known = depots.select(F.col("depot_id").alias("_known")).distinct()
    o = rasters_containing(orders, meta, "pickup_lat", "pickup_lon", "_np")
    o = rasters_containing(o, meta, "dropoff_lat", "dropoff_lon", "_nd")
    o = o.join(known, o["depot_id"] == known["_known"], "left")
    coords = ["pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"]
    all_usable = F.lit(True)
    for c in coords:
        all_usable = all_usable & _usable(F.col(c))
    reason = (F.when(F.col("status").isNull() | ~F.col("status").isin(PENDING, DELIVERED), "bad_status")
              .when(~all_usable, "missing_coordinate")
              .when((F.col("_np") == 0) | (F.col("_nd") == 0), "off_raster")
              .when(F.col("depot_id").isNotNull() & F.col("_known").isNull(), "unknown_depot"))
    return o.withColumn("reason", reason).drop("_np", "_nd", "_known")


def _uuid_like(*cols: Column) -> Column:
    """A UUID-formatted, name-based id from the given columns (stable on replay).

    Times count to the microsecond, so messages that differ in nothing else stay apart.
    """
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    h = F.sha2(F.to_json(F.struct(*cols), {"timestampFormat": micros, "timestampNTZFormat": micros}), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


SUBMISSION_COLS = ["customer_id", "store_name", "pickup_lat", "pickup_lon", "dropoff_lat",
                   "dropoff_lon", "depot_id", "submitted_at"]


def submissions_to_orders(messages: DataFrame, id_col: Column | None = None,
                          empty_depot_is_missing: bool = False) -> DataFrame:
    """Intake messages as pending orders: id, default depot, created_at."""
    oid = id_col if id_col is not None else F.expr("uuid()")
    return messages.select(
        oid.alias("order_id"), "customer_id", "store_name", "pickup_lat", "pickup_lon",
        "dropoff_lat", "dropoff_lon",
        depot_or_default(F.col("depot_id"), empty_depot_is_missing).alias("depot_id"),
        F.col("submitted_at").alias("created_at"), F.lit(PENDING).alias("status"))


def message_id() -> Column:
    """Name-based order id of an intake message: identical messages share it."""
    return _uuid_like(*[F.col(c) for c in SUBMISSION_COLS])


def match_existing(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Messages that match no existing order on customer, store, the four
    coordinates and creation time (nulls equal)."""
    keys = ["customer_id", "store_name", "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"]
    o = orders.select(*[F.col(k).alias(f"_o_{k}") for k in keys],
                      F.col("created_at").alias("_o_created_at"))
    cond = F.col("submitted_at").eqNullSafe(F.col("_o_created_at"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    return messages.join(o, cond, "left_anti")


def mark_delivered(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """Orders with status 'delivered' for every listed id; others unchanged.

    Ids are deduplicated first so an id listed twice acts once; unknown ids
    match nothing.
    """
    marked = ids.select(F.col("order_id").alias("_mark")).distinct()
    o = orders.join(marked, orders["order_id"] == marked["_mark"], "left")
    status = F.when(F.col("_mark").isNotNull(), F.lit(DELIVERED)).otherwise(F.col("status"))
    cols = [status.alias("status") if c == "status" else F.col(c) for c in ORDER_COLUMNS]
    return o.select(*cols)


__all__ = [
    "DEFAULT_DEPOT", "pending_orders", "latest_orders", "orders_to_deliveries",
    "order_status_counts", "depot_order_load", "store_order_ranking",
    "pending_backlog_age_quantiles", "approx_daily_customers", "validate_orders",
    "submissions_to_orders", "match_existing", "mark_delivered", "rasters_containing",
    "message_id",
]
