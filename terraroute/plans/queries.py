"""Queries over one data folder: each takes (spark, data_dir) and returns a
DataFrame. Jobs that write put their output in a fresh folder under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terraroute import schemas
from terraroute.functions.geo import octile_bound
from terraroute.functions.text import DEFAULT_DEPOT
from terraroute.operators import docs as D
from terraroute.operators import fleet as FL
from terraroute.operators import lattice as LT
from terraroute.operators import legs as LG
from terraroute.operators import orders as O
from terraroute.operators import terrain as TR
from terraroute.operators.routing import api as routing
from terraroute.operators.routing.engine import _checkpoint
from terraroute.plans import jobs
from terraroute.plans.context import Context
from terraroute.session import scratch_path
from terraroute.sources import files
from terraroute.sources import tables as TB
from terraroute.sources.tables import table_path

# Reference time of the backlog and heartbeat reports (the end of the data window).
AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)
SERVICE_BUDGET = 300.0


# ---------------------------------------------------------------------------
# Terrain


def raster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return TR.raster_scan(c.cells, c.meta)


def mask_nodata(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return TR.mask_nodata(c.cells, c.meta)


def terrain_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return TR.terrain_slope(c.cells, c.meta)


def cost_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return TR.build_costs(c.cells, c.meta).select("raster_id", "r", "c", "cost")


def build_cost_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cost surface of every raster and save it partitioned by raster.

    The surface is the session's shared, checkpointed one, so the save reads
    it instead of recomputing the slopes, and later routing jobs reuse it."""
    c = Context(spark, data_dir)
    store = scratch_path(spark, "costs")
    return jobs.save_cost_surface(c.costs, store)


def passable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return TR.passable_cells(c.costs, c.cells)


def grid_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return TR.grid_edges(TR.passable_cells(c.costs, c.cells), c.meta)


def raster_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.raster_extent(Context(spark, data_dir).meta)


def raster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return TR.raster_summary(c.cells, c.meta)


def cost_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return TR.cost_histogram(TR.build_costs(c.cells, c.meta))


def raster_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cells as a raster store twice (the second write replaces the
    first) and read the store back."""
    c = Context(spark, data_dir)
    store = scratch_path(spark, "rasters")
    jobs.save_raster_store(c.cells, c.meta, store)
    return jobs.save_raster_store(c.cells, c.meta, store)


# ---------------------------------------------------------------------------
# Orders


def _orders(spark, data_dir):
    return TB.read_table(spark, data_dir, "delivery_orders")


def pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.pending_orders(_orders(spark, data_dir))


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.latest_orders(_orders(spark, data_dir), 5)


def orders_to_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.orders_to_deliveries(_orders(spark, data_dir))


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_status_counts(_orders(spark, data_dir))


def depot_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.depot_order_load(_orders(spark, data_dir))


def store_order_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.store_order_ranking(_orders(spark, data_dir), 10)


def pending_backlog_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.pending_backlog_age_quantiles(_orders(spark, data_dir), AS_OF)


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.approx_daily_customers(_orders(spark, data_dir))


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split orders into a clean table and a quarantine with reasons; returns
    the quarantine rows (order_id, reason)."""
    c = Context(spark, data_dir)
    checked = _checkpoint(O.validate_orders(_orders(spark, data_dir), c.meta, c.table("depots")))
    out = scratch_path(spark, "validated-orders")
    checked.where(F.col("reason").isNull()).select(*schemas.ORDER_COLUMNS).write.parquet(f"{out}/clean")
    bad = checked.where(F.col("reason").isNotNull()).select("order_id", "reason")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def geo_to_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return LG.geo_to_cell(_orders(spark, data_dir), c.raster)


def dropoff_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order drop-offs per raster cell, over every raster containing them."""
    c = Context(spark, data_dir)
    o = _orders(spark, data_dir).select("status", "dropoff_lat", "dropoff_lon")
    j = TR.locate_points(o, "dropoff_lat", "dropoff_lon", c.meta)
    return (j.groupBy("raster_id", "r", "c")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("status") == "pending", 1)).alias("pending")))


def _work_orders(spark: SparkSession, data_dir: str, label: str) -> str:
    """A writable copy of the orders table for jobs that change it."""
    path = f"{scratch_path(spark, label)}/delivery_orders"
    jobs.copy_table(spark, table_path(data_dir, "delivery_orders"), path)
    return path


def _work_log(spark: SparkSession, data_dir: str, label: str) -> str:
    path = f"{scratch_path(spark, label)}/delivery_logs"
    jobs.copy_table(spark, table_path(data_dir, "delivery_logs"), path, partition_by="log_date")
    return path


def orders_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every intake message as a new pending order; returns the rows
    inserted. New ids are checked against the existing ones."""
    path = _work_orders(spark, data_dir, "orders-insert")
    existing = spark.read.schema(schemas.ORDERS).parquet(path)
    new = _checkpoint(O.submissions_to_orders(TB.read_table(spark, data_dir, "order_submissions")))
    clash = new.join(existing.select("order_id"), "order_id", "left_semi").limit(1).count()
    if clash:
        raise RuntimeError("generated order id already exists")
    new.write.mode("append").parquet(path)
    return new


def upsert_orders_from_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge intake messages into the orders table: each distinct message that
    matches no existing order becomes one new pending order. Running the merge
    twice adds nothing the second time; returns the table afterwards."""
    path = _work_orders(spark, data_dir, "orders-upsert")
    msgs = TB.read_table(spark, data_dir, "order_submissions")
    for _ in range(2):
        existing = spark.read.schema(schemas.ORDERS).parquet(path)
        fresh = O.match_existing(msgs.dropDuplicates(O.SUBMISSION_COLS), existing)
        new = _checkpoint(O.submissions_to_orders(fresh))
        new.write.mode("append").parquet(path)
    return spark.read.schema(schemas.ORDERS).parquet(path)


def writable_orders(spark: SparkSession, data_dir: str) -> str:
    return _work_orders(spark, data_dir, "orders")


# ---------------------------------------------------------------------------
# Fleet


def fleet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.fleet_scan(TB.read_table(spark, data_dir, "barn_manifests"))


def load_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.load_fleet(TB.read_table(spark, data_dir, "barn_manifests"))


def assign_drones(spark: SparkSession, data_dir: str) -> DataFrame:
    d = O.orders_to_deliveries(_orders(spark, data_dir))
    return FL.assign_drones(d, FL.load_fleet(TB.read_table(spark, data_dir, "barn_manifests")))


def reconcile_fleet_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.reconcile_fleet_registry(TB.read_table(spark, data_dir, "barn_manifests"),
                                       TB.read_table(spark, data_dir, "drones"))


def stale_drones(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.stale_drones(TB.read_table(spark, data_dir, "drones"), AS_OF, 24.0)


def fleet_capacity_by_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.fleet_capacity_by_depot(TB.read_table(spark, data_dir, "drones"),
                                      TB.read_table(spark, data_dir, "barn_manifests"))


def hub_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.hub_scan(TB.read_table(spark, data_dir, "depots"), DEFAULT_DEPOT)


def deliveries_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnested delivery files; a file without any bytes is an error."""
    files.require_content(spark, table_path(data_dir, "delivery_manifests"))
    return files.deliveries_scan(TB.read_table(spark, data_dir, "delivery_manifests"))


# ---------------------------------------------------------------------------
# Legs and routing


def expand_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    d = O.orders_to_deliveries(_orders(spark, data_dir))
    pairs = FL.assign_drones(d, FL.load_fleet(c.table("barn_manifests")))
    return LG.expand_legs(pairs, d, c.hub)


def pending_leg_requests(c: Context) -> tuple[DataFrame, DataFrame]:
    """Legs 1-3 of every pending order (no drone pairing) and their requests."""
    o = O.pending_orders(c.table("delivery_orders"))
    d = o.select(
        "order_id",
        F.struct(F.col("store_name").alias("name"), F.col("pickup_lat").alias("lat"),
                 F.col("pickup_lon").alias("lon")).alias("pickup"),
        F.struct(F.col("customer_id").alias("name"), F.col("dropoff_lat").alias("lat"),
                 F.col("dropoff_lon").alias("lon")).alias("dropoff"))
    pairs = o.select("order_id", F.lit(None).cast("string").alias("drone_id"),
                     F.lit(None).cast("double").alias("speed_mps"))
    legs = _checkpoint(LG.expand_legs(pairs, d, c.hub))
    return legs, LG.leg_requests(legs, c.raster)


def route_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    _, reqs = pending_leg_requests(c)
    routes, _ = routing.route_requests(reqs, c.surface)
    return routes.select("route_id", "start_r", "start_c", "goal_r", "goal_c", "cost", "status")


def unroutable(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    legs, reqs = pending_leg_requests(c)
    routes, _ = routing.route_requests(reqs, c.surface)
    bad = routes.where(F.col("status") != "ok").select("route_id", "status")
    return bad.join(legs.select("route_id", "order_id"), "route_id").select(
        "route_id", "order_id", "status")


def route_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    _, reqs = pending_leg_requests(c)
    _, points = routing.route_requests(reqs, c.surface, with_paths=True)
    return points


def route_cost_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    _, reqs = pending_leg_requests(c)
    r = c.raster
    ok = reqs.where(r.inside(F.col("start_r"), F.col("start_c"))
                    & r.inside(F.col("goal_r"), F.col("goal_c")))
    min_cost = c.raster_costs.agg(F.min("cost")).first()[0]
    return ok.select("route_id", octile_bound(F.col("goal_r") - F.col("start_r"),
                                              F.col("goal_c") - F.col("start_c"),
                                              F.lit(min_cost)).alias("bound"))


def _depot_sources(c: Context, active_only: bool) -> DataFrame:
    r = c.raster
    d = c.table("depots")
    if active_only:
        d = d.where(F.coalesce(F.col("is_active"), F.lit(False)))
    rr, cc = r.row(F.col("lat")), r.col(F.col("lon"))
    return d.where(r.inside(rr, cc)).select(
        F.col("depot_id").alias("source_id"), F.lit(r.raster_id).alias("raster_id"),
        rr.alias("r"), cc.alias("c"))


def cost_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    out = routing.cost_distance(_depot_sources(c, False), c.surface)
    return out.select(F.col("source_id").alias("depot_id"), "r", "c", "dist", "pred_r", "pred_c")


def depot_service_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells each active depot reaches within the budget; the search stops
    spreading past the budget, which keeps it exact inside it."""
    c = Context(spark, data_dir)
    src = _depot_sources(c, True)
    out = routing.cost_distance(src, c.surface, max_dist=SERVICE_BUDGET)
    agg = out.groupBy("source_id").agg(F.count(F.lit(1)).alias("cells"),
                                       F.max("dist").alias("max_dist"))
    return (src.select("source_id").join(agg, "source_id", "left")
            .select(F.col("source_id").alias("depot_id"),
                    F.coalesce("cells", F.lit(0)).cast("long").alias("cells"), "max_dist"))


def _store_cells(c: Context) -> DataFrame:
    """Each store's most frequent pickup cell on the raster (ties to smaller r, c)."""
    r = c.raster
    o = c.table("delivery_orders")
    rr, cc = r.row(F.col("pickup_lat")), r.col(F.col("pickup_lon"))
    cells = (o.where(F.col("store_name").isNotNull() & r.inside(rr, cc))
             .groupBy("store_name", rr.alias("r"), cc.alias("c")).agg(F.count(F.lit(1)).alias("n")))
    best = cells.groupBy("store_name").agg(
        F.min(F.struct((-F.col("n")).alias("k"), "r", "c")).alias("b"))
    return best.select("store_name", F.col("b.r").alias("r"), F.col("b.c").alias("c"))


def depot_store_cost_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least route cost from every active depot to every store's pickup cell.

    One forward search per depot serves all stores; only the store cells are
    read from it. A store that a depot cannot reach has a null cost.
    """
    c = Context(spark, data_dir)
    stores = _store_cells(c).withColumn("raster_id", F.lit(c.raster.raster_id))
    cost = routing.costs_at(_depot_sources(c, True), stores, c.surface)
    return cost.select(F.col("source_id").alias("depot_id"), "store_name", F.col("r").cast("long").alias("r"),
                       F.col("c").cast("long").alias("c"), F.col("dist").alias("cost"))


def nearest_depot_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pending order, the active depot with the cheapest route to its
    pickup. One search per depot serves all pickups, and only the pickup cells
    are read from it (ties to the smaller id)."""
    c = Context(spark, data_dir)
    r = c.raster
    o = O.pending_orders(c.table("delivery_orders"))
    rr, cc = r.row(F.col("pickup_lat")), r.col(F.col("pickup_lon"))
    o = o.where(r.inside(rr, cc)).select("order_id", rr.cast("int").alias("r"), cc.cast("int").alias("c"))
    cells = o.select("r", "c").distinct().withColumn("raster_id", F.lit(r.raster_id))
    near = (routing.costs_at(_depot_sources(c, True), cells, c.surface).where(F.col("dist").isNotNull())
            .groupBy("r", "c").agg(F.min(F.struct("dist", "source_id")).alias("b")))
    return (o.join(near, ["r", "c"], "left")
            .select("order_id", F.col("b.source_id").alias("depot_id"), F.col("b.dist").alias("cost")))


# ---------------------------------------------------------------------------
# Lattice and elevation


def sample_lattice(spark: SparkSession, data_dir: str) -> DataFrame:
    return LT.sample_lattice(LT.region_bounds(TB.read_table(spark, data_dir, "depots")), 0.001)


def _points(c: Context) -> DataFrame:
    d = c.table("depots").select(F.lit("depot").alias("kind"), F.col("depot_id").alias("id"), "lat", "lon")
    o = c.table("delivery_orders")
    p = o.select(F.lit("pickup").alias("kind"), F.col("order_id").alias("id"),
                 F.col("pickup_lat").alias("lat"), F.col("pickup_lon").alias("lon"))
    q = o.select(F.lit("dropoff").alias("kind"), F.col("order_id").alias("id"),
                 F.col("dropoff_lat").alias("lat"), F.col("dropoff_lon").alias("lon"))
    return d.unionByName(p).unionByName(q)


def sample_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return LT.sample_elevation(_points(c), c.cells, c.raster).select("kind", "id", "elevation")


def georeference(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    lattice = LT.sample_lattice(LT.region_bounds(c.table("depots")), 0.001)
    samples = LT.sample_elevation(lattice, c.cells, c.raster)
    return LT.georeference(samples, 0.001)


# ---------------------------------------------------------------------------
# Leg log


def _logs(spark, data_dir):
    return TB.read_table(spark, data_dir, "delivery_logs")


def dedupe_leg_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a writable copy of the log, rewriting only the log_date
    partitions that held a removed record; returns the deduplicated rows."""
    return jobs.dedupe_log(spark, _work_log(spark, data_dir, "dedupe"))


def log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log's records as a batch to a copy of the log; returns the
    appended rows with their flight ids."""
    path = _work_log(spark, data_dir, "log-append")
    return jobs.append_log_rows(spark, _logs(spark, data_dir), path)


def compact_log_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a copy of the log into fewer, larger files per date partition;
    returns the log read back."""
    return jobs.compact_log(spark, _work_log(spark, data_dir, "compact")).select(*schemas.LOG_COLUMNS)


def create_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the partitioned log table (twice: the second call leaves it
    untouched), load the log into it and report the rows per partition."""
    loc = scratch_path(spark, "catalog")
    database = f"log_{loc[-12:]}"
    TB.create_log_table(spark, loc, database)
    TB.create_log_table(spark, loc, database)
    rows = _logs(spark, data_dir).select(*schemas.LOG_COLUMNS).repartitionByRange("log_date", "timestamp", "flight_id")
    rows.write.insertInto(f"{database}.delivery_logs")
    return spark.table(f"{database}.delivery_logs").groupBy("log_date").agg(F.count(F.lit(1)).alias("rows"))


def create_operational_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the depots, orders and drones tables in a database of their own,
    load the data folder's rows into them and report how many each one holds;
    a second create leaves them untouched."""
    loc = scratch_path(spark, "catalog")
    database = f"operations_{loc[-12:]}"
    names = ("depots", "delivery_orders", "drones")
    TB.create_operational_tables(spark, loc, database)
    for name in names:
        table = f"{database}.{name}"
        TB.read_table(spark, data_dir, name).select(*spark.table(table).columns).write.insertInto(table)
    TB.create_operational_tables(spark, loc, database)
    counts = [spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows") for n in names]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------------------
# Path documents


def _docs(spark, data_dir):
    return TB.read_table(spark, data_dir, "path_documents")


def path_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.path_scan(_docs(spark, data_dir))


def cell_to_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.cell_to_geo(_docs(spark, data_dir))


def point_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.point_bounds(_docs(spark, data_dir), 0.2)


def simplify_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.simplify_paths(_docs(spark, data_dir))


def validate_path_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken documents with the first reason; the points of sound documents
    go to a clean table."""
    checked = _checkpoint(D.validate_path_documents(_docs(spark, data_dir)))
    out = scratch_path(spark, "path-docs")
    D.path_scan(checked.where(F.col("reason").isNull()).drop("reason")).write.parquet(f"{out}/clean")
    return checked.where(F.col("reason").isNotNull()).select("doc_path", "reason")


def price_saved_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return D.price_saved_paths(_docs(spark, data_dir), c.costs, c.meta)


def path_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every non-empty saved path as a JSON-lines document with its run,
    drone and leg, into a new run folder, and read the documents back."""
    docs = _docs(spark, data_dir).where(F.col("path").isNotNull())
    name = F.regexp_extract("doc_path", r"([^/]+)_leg(\d+)_path\.json$", 1)
    leg = F.regexp_extract("doc_path", r"_leg(\d+)_path\.json$", 1)
    run = F.regexp_extract("doc_path", r"runs/([^/]+)/", 1)
    out = docs.select("doc_path", F.when(run != "", run).alias("run"),
                      F.when(name != "", name).alias("drone_id"),
                      F.when(leg != "", leg.cast("int")).alias("leg"), "path", "transform")
    folder = jobs.write_path_documents(out, scratch_path(spark, "documents"))
    back = files.read_path_documents(spark, folder)
    return back.select("doc_path", "run", "drone_id", "leg", "path", "transform")
