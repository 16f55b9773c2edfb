"""Jobs with side effects: saving rasters and costs, appending and rewriting
the operational tables, writing path documents.

Each job takes explicit table locations. Rewrites of a table in place go
through a folder beside it (see ``rewrites``), and appends are keyed so that a
rerun adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terraroute import schemas
from terraroute.operators import logs as L
from terraroute.operators import orders as O
from terraroute.operators.routing.engine import _checkpoint
from terraroute.plans import rewrites

DELIVERED = "order_id string, delivered_at timestamp_ntz"

def _read(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str, mode: str = "overwrite",
                      sort_cols: list[str] | None = None) -> None:
    """Write ``df`` partitioned by ``column``.

    In overwrite mode the session's dynamic partition overwrite replaces only
    the partitions present in ``df``. Rows are range-partitioned on the
    partition column and the sort columns first, so a large partition is split
    over several tasks and files instead of landing in one. Leg records are
    sorted by time and flight unless told otherwise.
    """
    if sort_cols is None:
        sort_cols = [c for c in ("timestamp", "flight_id") if c in df.columns]
    order = [column] + sort_cols
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def save_raster_store(cells: DataFrame, meta: DataFrame, store: str) -> DataFrame:
    """Save distinct cells partitioned by raster_id, replacing only the rasters
    written, with the meta rows alongside; returns the store read back."""
    distinct = cells.dropDuplicates(["raster_id", "r", "c"]).select("raster_id", "r", "c", "value")
    write_partitioned(distinct, f"{store}/cells", "raster_id", sort_cols=["r", "c"])
    written = distinct.select("raster_id").distinct()
    write_partitioned(meta.join(written, "raster_id", "left_semi"), f"{store}/meta", "raster_id")
    spark = cells.sparkSession
    back = spark.read.schema(distinct.schema).parquet(f"{store}/cells")
    return back.select("raster_id", F.col("r").cast("int"), F.col("c").cast("int"),
                       F.col("value").cast("float"))


def save_cost_surface(costs: DataFrame, store: str) -> DataFrame:
    """Save (raster_id, r, c, slope, cost) partitioned by raster_id, replacing
    earlier costs of the same rasters only; returns the table read back."""
    costs = costs.select("raster_id", "r", "c", "slope", "cost")
    write_partitioned(costs, store, "raster_id", sort_cols=["r", "c"])
    back = costs.sparkSession.read.schema(costs.schema).parquet(store)
    return back.select("raster_id", "r", "c", "slope", "cost")


def copy_table(spark: SparkSession, src: str, dst: str, partition_by: str | None = None) -> None:
    """Copy a table into a writable location (once, at set-up)."""
    df = spark.read.parquet(src)
    if partition_by:
        write_partitioned(df, dst, partition_by)
    else:
        df.write.mode("errorifexists").parquet(dst)


def append_log_rows(spark: SparkSession, rows: DataFrame, log_path: str) -> DataFrame:
    """Append leg records to the log (partitioned by log_date).

    Missing or empty flight ids get a UUID and log_date comes from the
    timestamp. The prepared rows are materialised first so the ids written and
    the ids returned are the same. Appending does not deduplicate.
    """
    prepared = _checkpoint(L.prepare_log_rows(rows))
    write_partitioned(prepared, log_path, "log_date", mode="append")
    return prepared


def append_new_legs(rows: DataFrame, log_path: str) -> None:
    """Append log rows whose flight_id the log does not hold yet on their dates, the only ones that are read."""
    spark = rows.sparkSession
    if rewrites.TableFolder(spark, log_path).exists(log_path):
        dates = [r[0] for r in rows.select("log_date").distinct().toLocalIterator()]
        held = _read(spark, log_path, schemas.DELIVERY_LOGS).where(F.col("log_date").isin(dates)).select("flight_id")
        rows = _checkpoint(rows.join(held, "flight_id", "left_anti"))
    write_partitioned(rows, log_path, "log_date", mode="append")


def deliver(legs: DataFrame, orders_path: str, log_path: str) -> None:
    """Log the legs of delivered orders (order_id and the log's columns) and note these orders as delivered.

    The legs are first written to ``<orders>.flights/<run>``. If a run stops
    after that, ``finish_deliveries`` completes it, so no order flies twice.
    """
    table, run = rewrites.TableFolder(legs.sparkSession, f"{orders_path.rstrip('/')}.flights"), uuid.uuid4().hex[:12]
    planned = f"{table.path}/{run}"
    legs.write.parquet(planned)
    legs = _read(legs.sparkSession, planned, legs.schema)
    write_partitioned(legs.select(*schemas.LOG_COLUMNS), log_path, "log_date", mode="append")
    record_delivered(legs.select("order_id").distinct(), orders_path)
    table.remove_own(planned)


def finish_deliveries(spark: SparkSession, orders_path: str, log_path: str) -> None:
    """Complete deliveries that stopped between planning their legs and noting their orders."""
    table = rewrites.TableFolder(spark, f"{orders_path.rstrip('/')}.flights")
    for run in table.names(f"{table.path}/*"):
        if table.exists(f"{table.path}/{run}/_SUCCESS") and not table.exists(f"{table.path}.run-{run}.done"):
            legs = spark.read.parquet(f"{table.path}/{run}")
            append_new_legs(legs.select(*schemas.LOG_COLUMNS), log_path)
            record_delivered(legs.select("order_id").distinct(), orders_path)
            table.note(run, "done", [])


def delivered_path(orders_path: str) -> str:
    """Where the ids of delivered orders are kept, beside the orders table."""
    return f"{orders_path.rstrip('/')}.delivered"


def record_delivered(ids: DataFrame, orders_path: str) -> None:
    """Note orders as delivered by appending their ids; the orders table stays as it is."""
    ids.select("order_id", F.localtimestamp().alias("delivered_at")).write.mode("append").parquet(delivered_path(orders_path))


def current_orders(spark: SparkSession, orders_path: str) -> DataFrame:
    """The orders table with the status 'delivered' for every order noted as delivered."""
    rewrites.recover(spark, orders_path)
    orders = _read(spark, orders_path, schemas.ORDERS)
    if not rewrites.TableFolder(spark, orders_path).exists(delivered_path(orders_path)):
        return orders
    return O.mark_delivered(orders, spark.read.schema(DELIVERED).parquet(delivered_path(orders_path)))


def waiting_orders(spark: SparkSession, orders_path: str) -> DataFrame:
    """Pending orders that are not noted as delivered; only these are read and joined."""
    rewrites.recover(spark, orders_path)
    pending = O.pending_orders(_read(spark, orders_path, schemas.ORDERS))
    if not rewrites.TableFolder(spark, orders_path).exists(delivered_path(orders_path)):
        return pending
    return pending.join(spark.read.schema(DELIVERED).parquet(delivered_path(orders_path)), "order_id", "left_anti")


def mark_delivered_orders(spark: SparkSession, orders_path: str, ids: DataFrame) -> DataFrame:
    """Mark the listed orders delivered in the orders table itself, which is
    rewritten beside the old one; returns the table afterwards."""
    return rewrites.rewrite_table(spark, orders_path, schemas.ORDERS, lambda orders: O.mark_delivered(orders, ids))


def dedupe_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Drop replayed and retried legs from the log at ``log_path``; returns the legs kept.

    Only dates that lose a record are rewritten. Legs logged meanwhile stay.
    """
    def change(log: DataFrame) -> tuple[DataFrame, list]:
        nonlocal kept
        kept = _checkpoint(L.dedupe_leg_log(log))
        per_date = lambda rows, n: rows.groupBy("log_date").agg(F.count(F.lit(1)).alias(n))
        lost = per_date(log, "before").join(per_date(kept, "after"), "log_date", "left")
        dates = [r[0] for r in lost.where("after IS NULL OR after < before").select("log_date").toLocalIterator()]
        return kept.where(F.col("log_date").isin(dates)), dates

    kept = None
    rewrites.rewrite_partitions(spark, log_path, schemas.DELIVERY_LOGS, "log_date", change, write_partitioned)
    return kept


def compact_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Rewrite every date of the log at ``log_path`` into fewer, larger files; returns the log read back."""
    def change(log: DataFrame) -> tuple[DataFrame, list]:
        return log, [r[0] for r in log.select("log_date").distinct().toLocalIterator()]

    return rewrites.rewrite_partitions(spark, log_path, schemas.DELIVERY_LOGS, "log_date", change, write_partitioned)


def write_path_documents(docs: DataFrame, folder: str) -> str:
    """Write path documents as JSON lines into a new run folder under
    ``folder``; earlier runs are never overwritten. Returns the run folder."""
    run = f"{folder.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    docs.write.mode("errorifexists").json(run)
    return run
