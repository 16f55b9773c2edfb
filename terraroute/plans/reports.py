"""Reports that set routes, the leg log, orders and terrain against each other.

Each query takes (spark, data_dir) and returns a DataFrame. Those that also save
tables put them in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terraroute.functions.geo import centre_lat, centre_lon, haversine_m, octile_bound, safe_ratio
from terraroute.functions.text import DEFAULT_DEPOT, depot_or_default, norm_status
from terraroute.operators import docs as D
from terraroute.operators import fleet as FL
from terraroute.operators import lattice as LT
from terraroute.operators import legs as LG
from terraroute.operators import logs as L
from terraroute.operators import orders as O
from terraroute.operators import terrain as TR
from terraroute.operators.routing import api as routing
from terraroute.operators.routing.engine import _checkpoint
from terraroute.plans import jobs
from terraroute.plans.context import Context
from terraroute.plans.queries import expand_legs, pending_leg_requests
from terraroute.session import scratch_path
from terraroute.sources import files
from terraroute.sources.tables import read_table

PLACES = ["pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"]


# ---------------------------------------------------------------------------
# Orders and the leg log


def depot_rebalance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending orders against idle drones per depot: where drones are short or spare.

    Orders without a depot count for the default one. Idle drones without a
    depot form a row of their own, as they can be sent anywhere.
    """
    side = lambda df, known, active, pending, idle: df.select(
        "depot_id", F.lit(known).alias("known"), active.alias("is_active"), F.lit(pending).alias("pending"),
        F.lit(idle).alias("idle"))
    nothing = F.lit(None).cast("boolean")
    orders = O.pending_orders(read_table(spark, data_dir, "delivery_orders"))
    idle = read_table(spark, data_dir, "drones").where(norm_status(F.col("status")) == "idle")
    rows = (side(read_table(spark, data_dir, "depots"), True, F.col("is_active"), 0, 0)
            .unionByName(side(orders.select(depot_or_default(F.col("depot_id")).alias("depot_id")), False, nothing, 1, 0))
            .unionByName(side(idle, False, nothing, 0, 1)))
    return (rows.groupBy("depot_id")
            .agg(F.max("known").alias("known"), F.max("is_active").alias("is_active"),
                 F.sum("pending").cast("long").alias("pending"), F.sum("idle").cast("long").alias("idle"))
            .withColumn("shortage", F.col("pending") - F.col("idle")))


def _usable(df: DataFrame, columns: list[str]) -> Column:
    """Whether all the columns have a value that can be compared."""
    kinds = dict(df.dtypes)
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.col(c).isNotNull()
        if kinds[c] == "double":
            ok = ok & ~F.coalesce(F.isnan(c), F.lit(False))
    return ok


def nearest_flight(rows: DataFrame, flights: DataFrame, keys: list[str], later: bool, into: str) -> DataFrame:
    """``rows`` with the flight of equal ``keys`` that is next in time, as a struct ``into`` or null.

    Both tables have the keys and a time ``at``. With ``later`` it is the earliest
    flight not before the row, else the latest not after it; ties go to the
    smallest flight_id. One pass in order of time over each key's rows finds
    them, so no row meets all flights of its key. Null and NaN keys match nothing.
    """
    found = F.struct(*[c for c in flights.columns if c not in [*keys, "at"]])
    own = rows.select(*keys, "at", F.struct(*rows.columns).alias("_row"))
    both = (own.where(_usable(rows, keys))
            .unionByName(flights.where(_usable(flights, keys)).select(*keys, "at", found.alias("_flight")),
                         allowMissingColumns=True))
    time = F.desc("at") if later else F.asc("at")
    order = (Window.partitionBy(*keys).orderBy(time, F.col("_row").isNotNull(), F.desc("_flight.flight_id"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (both.withColumn(into, F.last("_flight", ignorenulls=True).over(order))
               .where(F.col("_row").isNotNull()).select("_row.*", into))
    return matched.unionByName(rows.where(~_usable(rows, keys)), allowMissingColumns=True)


def order_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from each delivered order to the flight that carried it.

    The log has no order ids: a flight belongs to an order when it flew between
    exactly its places, at or after its creation; the earliest one counts.
    """
    orders = (read_table(spark, data_dir, "delivery_orders").where(norm_status(F.col("status")) == "delivered")
              .select("order_id", "store_name", "depot_id", *PLACES, F.col("created_at").alias("at")))
    flights = read_table(spark, data_dir, "delivery_logs").where("leg_type = 'leg2'").select(
        F.col("start_lat").alias("pickup_lat"), F.col("start_lon").alias("pickup_lon"),
        F.col("end_lat").alias("dropoff_lat"), F.col("end_lon").alias("dropoff_lon"),
        F.col("timestamp").alias("at"), "flight_id", "drone_id", F.col("timestamp").alias("flown"))
    out = nearest_flight(orders, flights, PLACES, True, "flight")
    lead = (F.unix_micros(F.col("flight.flown").cast("timestamp")) - F.unix_micros(F.col("at").cast("timestamp"))) / 60e6
    return out.select("order_id", "store_name", "depot_id", "flight.flight_id", "flight.drone_id",
                      lead.alias("lead_minutes"))


def rebuild_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged legs put back together as deliveries, and the legs that belong to none.

    A delivery leg is joined by the same drone's last flight to its start and
    first flight from its end.
    """
    log = _checkpoint(L.dedupe_leg_log(read_table(spark, data_dir, "delivery_logs")))
    ends = ["start_lat", "start_lon", "end_lat", "end_lon"]
    place = lambda lat, lon: [F.col(lat).alias("lat"), F.col(lon).alias("lon")]
    of = lambda kind, *where: log.where(F.col("leg_type") == kind).select(
        "drone_id", *where, F.col("timestamp").alias("at"), "flight_id", "cost")
    keys = ["drone_id", "lat", "lon"]
    trips = log.where("leg_type = 'leg2'").select("flight_id", "drone_id", "cost", *ends, F.col("timestamp").alias("at"))
    trips = nearest_flight(trips.withColumns({"lat": F.col("start_lat"), "lon": F.col("start_lon")}),
                           of("leg1", *place("end_lat", "end_lon")), keys, False, "first")
    trips = nearest_flight(trips.withColumns({"lat": F.col("end_lat"), "lon": F.col("end_lon")}),
                           of("leg3", *place("start_lat", "start_lon")), keys, True, "last")
    whole = F.col("first").isNotNull() & F.col("last").isNotNull()
    total = F.col("first.cost") + F.col("cost") + F.col("last.cost")
    trips = _checkpoint(trips.select(
        "flight_id", "drone_id", F.when(whole, "complete").otherwise("partial").alias("status"),
        F.col("first.flight_id").alias("leg1_id"), F.col("last.flight_id").alias("leg3_id"),
        F.when(whole & ~F.isnan(total), total).alias("total_cost")))
    used = trips.select(F.explode(F.array("leg1_id", "leg3_id")).alias("flight_id")).where("flight_id IS NOT NULL")
    stray = (log.where("leg_type IN ('leg1', 'leg3')").join(used, "flight_id", "left_anti")
             .select("flight_id", "drone_id", F.lit("stray").alias("status")))
    return trips.unionByName(stray, allowMissingColumns=True)


def route_detour_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged cost against the least that the distance allows, per leg type and day."""
    c = Context(spark, data_dir)
    legs = TR.locate_legs(L.dedupe_leg_log(c.table("delivery_logs")).where("cost IS NOT NULL AND NOT isnan(cost)"),
                          ["leg_type", "log_date", "cost"], c.meta)
    cheapest = c.costs.groupBy("raster_id").agg(F.min("cost").alias("least"))
    bound = octile_bound(F.col("goal_r") - F.col("start_r"), F.col("goal_c") - F.col("start_c"), F.col("least"))
    return (legs.join(cheapest, "raster_id").withColumn("bound", bound).where("bound > 0")
            .groupBy("leg_type", "log_date")
            .agg(F.count(F.lit(1)).alias("legs"), F.sum("cost").alias("total_cost"), F.sum("bound").alias("total_bound"),
                 F.max(F.col("cost") / F.col("bound")).alias("max_ratio"))
            .select("leg_type", "log_date", "legs", "total_cost", "total_bound",
                    (F.col("total_cost") / F.col("total_bound")).alias("ratio"), "max_ratio"))


# ---------------------------------------------------------------------------
# Routes


def search_bound_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each routed leg's lower bound against its least cost: near 1, the bound could end a search early."""
    c = Context(spark, data_dir)
    legs, requests = pending_leg_requests(c)
    routes, _ = routing.route_requests(requests, c.surface)
    least = c.raster_costs.agg(F.min("cost")).first()[0]
    bound = octile_bound(F.col("goal_r") - F.col("start_r"), F.col("goal_c") - F.col("start_c"), F.lit(least))
    return (routes.where("status = 'ok'").join(legs.select("route_id", "leg_number"), "route_id")
            .select("route_id", "leg_number", bound.alias("bound"), "cost")
            .withColumn("tightness", safe_ratio(F.col("bound"), F.col("cost"))))


def compare_blocking_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pending leg routed with steep ground blocked and with level ground blocked.

    A leg that starts in its goal cell needs no move, so it is fine under both.
    """
    found = []
    for name, rule in (("barrier", TR.default_blocked), ("flat", TR.level_blocked)):
        c = Context(spark, data_dir, blocked=rule)
        if not found:
            requests = _checkpoint(pending_leg_requests(c)[1])
        routes, _ = routing.route_requests(requests, c.surface)
        stays = ((F.col("start_r") == F.col("goal_r")) & (F.col("start_c") == F.col("goal_c"))
                 & (F.col("status") == "blocked_goal"))
        found.append(routes.select("route_id", F.when(stays, "ok").otherwise(F.col("status")).alias(f"{name}_status"),
                                   F.when(stays, 0.0).otherwise(F.col("cost")).alias(f"{name}_cost")))
    return found[0].join(found[1], "route_id").withColumn(
        "dearer", safe_ratio(F.col("flat_cost"), F.col("barrier_cost")))


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day that every drone spends in the air, by its legs' great-circle flight times.

    Only legs that start and end on some raster count; the others have broken coordinates.
    """
    meta = read_table(spark, data_dir, "terrain_meta")
    legs = _checkpoint(L.dedupe_leg_log(read_table(spark, data_dir, "delivery_logs")))
    seconds = L.leg_metrics_metres(legs, FL.load_fleet(read_table(spark, data_dir, "barn_manifests"))).where("seconds > 0 AND NOT isnan(seconds)")
    on = O.rasters_containing(legs, meta, "start_lat", "start_lon", "starts", "flight_id")
    on = O.rasters_containing(on, meta, "end_lat", "end_lon", "ends", "flight_id").where("starts > 0 AND ends > 0")
    return L.fleet_utilization(on.select("flight_id", "drone_id", "timestamp").join(seconds.select("flight_id", "seconds"), "flight_id"))


def leg_energy_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each drone's range covers its legs, and its whole dispatch, in metres along the routes."""
    c = Context(spark, data_dir)
    m = c.raster
    legs = _checkpoint(expand_legs(spark, data_dir))
    _, points = routing.route_requests(LG.leg_requests(legs, m), c.surface, with_paths=True)
    before = Window.partitionBy("route_id").orderBy("seq")
    lat = lambda r, k: centre_lat(r, k, F.lit(m.y0), F.lit(m.ry), F.lit(m.dy))
    lon = lambda r, k: centre_lon(r, k, F.lit(m.x0), F.lit(m.dx), F.lit(m.rx))
    step = haversine_m(lat(F.col("r0"), F.col("c0")), lon(F.col("r0"), F.col("c0")),
                       lat(F.col("r"), F.col("c")), lon(F.col("r"), F.col("c")))
    flown = (points.withColumns({"r0": F.lag("r").over(before), "c0": F.lag("c").over(before)})
             .groupBy("route_id").agg(F.sum(F.coalesce(step, F.lit(0.0))).alias("path_m")))
    reach = FL.load_fleet(c.table("barn_manifests")).select("drone_id", (1000 * F.col("range_km")).alias("range_m"))
    order = Window.partitionBy("order_id")
    rows = (legs.select("route_id", "order_id", "drone_id", "leg_number").join(flown, "route_id", "left")
            .join(reach, "drone_id", "left")
            .withColumn("dispatch_m", F.when(F.count("path_m").over(order) == F.count(F.lit(1)).over(order),
                                             F.sum("path_m").over(order))))
    return rows.select("route_id", "order_id", "drone_id", "leg_number", "path_m", "range_m",
                       (F.col("path_m") <= F.col("range_m")).alias("leg_ok"), "dispatch_m",
                       (F.col("dispatch_m") <= F.col("range_m")).alias("dispatch_ok"))


def hub_cost_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least cost from each raster's hub to every cell and back, saved per raster.

    The hub is the default depot on the raster where it lies, elsewhere the
    depot with the smallest id.
    """
    c = Context(spark, data_dir)
    on = TR.locate_points(c.table("depots").select("depot_id", "lat", "lon"), "lat", "lon", c.meta)
    hubs = _checkpoint(on.groupBy("raster_id").agg(
        F.min(F.struct((F.col("depot_id") != DEFAULT_DEPOT).alias("other"), "depot_id", "r", "c")).alias("hub"))
        .select("raster_id", F.col("hub.depot_id").alias("source_id"), "hub.r", "hub.c"))
    there, back = routing.cost_distance(hubs, c.all_surfaces), routing.cost_distance(hubs, c.all_surfaces, reverse=True)
    keys = ["raster_id", "r", "c"]
    field = (TR.raster_grid(c.meta).join(hubs.select("raster_id", F.col("source_id").alias("depot_id")), "raster_id")
             .join(there.select(*keys, F.col("dist").alias("from_hub")), keys, "left")
             .join(back.select(*keys, F.col("dist").alias("to_hub")), keys, "left")
             .select("raster_id", F.col("r").cast("int").alias("r"), F.col("c").cast("int").alias("c"), "depot_id",
                     "from_hub", "to_hub"))
    store = scratch_path(spark, "hub-field")
    jobs.write_partitioned(field, store, "raster_id", sort_cols=["r", "c"])
    return spark.read.schema(field.schema).parquet(store).select(*field.columns)


# ---------------------------------------------------------------------------
# Terrain


def path_climb_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climb, descent and highest ground of every saved path, from the elevations beneath it."""
    c = Context(spark, data_dir)
    return D.path_climb_profile(c.table("path_documents"), TR.mask_nodata(c.cells, c.meta), c.meta)


def build_terrain_for_points(spark: SparkSession, data_dir: str, res: float = 0.001) -> DataFrame:
    """Sample elevations over the box around each delivery file's points and turn them into movement costs.

    Elevations with their georeference and costs are saved per delivery file,
    replacing earlier ones of the same file.
    """
    c = Context(spark, data_dir)
    listed = files.deliveries_scan(c.table("delivery_manifests"))
    points = listed.select("manifest_id", F.explode(F.array(
        F.struct("pickup.lat", "pickup.lon"), F.struct("dropoff.lat", "dropoff.lon"))).alias("p")).select("manifest_id", "p.*")
    bounds = (TR.locate_points(points, "lat", "lon", c.meta).groupBy(F.col("manifest_id").alias("region"))
              .agg(F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
                   F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon")))
    lattice = LT.sample_lattice(bounds, res)
    under = (TR.locate_points(lattice.select("region", "i", "j", "lat", "lon"), "lat", "lon", c.meta)
             .join(TR.mask_nodata(c.cells, c.meta), ["raster_id", "r", "c"])
             .groupBy("region", "i", "j").agg(F.min(F.struct("raster_id", "value")).alias("cell")))
    samples = (lattice.join(under, ["region", "i", "j"], "left")
               .select("region", "i", "j", "lat", "lon", F.col("cell.value").alias("elevation")))
    store = scratch_path(spark, "point-terrain")
    grid = LT.georeference(samples, res, keep=["lat", "lon"]).withColumnRenamed("region", "manifest_id")
    jobs.write_partitioned(grid, f"{store}/elevations", "manifest_id", sort_cols=["r", "c"])
    grid = spark.read.schema(grid.schema).parquet(f"{store}/elevations")

    cells = grid.withColumnRenamed("manifest_id", "raster_id")
    meta = cells.groupBy("raster_id").agg(
        (F.max("r") + 1).alias("height"), (F.max("c") + 1).alias("width"), F.lit(LT.NODATA).alias("nodata"))
    meta = _checkpoint(meta)
    costs = TR.build_costs(cells.select("raster_id", "r", "c", "value"), meta).withColumnRenamed("raster_id", "manifest_id")
    out = grid.join(costs, ["manifest_id", "r", "c"]).select(
        "manifest_id", "r", "c", "lat", "lon", F.col("value").alias("elevation"), "cost")
    jobs.write_partitioned(out, f"{store}/costs", "manifest_id", sort_cols=["r", "c"])
    return spark.read.schema(out.schema).parquet(f"{store}/costs").select(*out.columns)
