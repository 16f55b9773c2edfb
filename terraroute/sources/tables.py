"""Reading the operational tables and creating the managed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terraroute import schemas
from terraroute.session import ensure_package_on_workers


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def file_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Size and time of the last change of a file or folder."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(at).getLength(), fs.getFileStatus(at).getModificationTime()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema (no inference)."""
    ensure_package_on_workers(spark)
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_operational_tables(spark: SparkSession, location: str,
                              database: str | None = None) -> DataFrame:
    """Create the depots, orders and drones tables when absent.

    Existing tables are left untouched (``IF NOT EXISTS``). The tables are
    unmanaged Parquet tables at ``location/<name>`` so several engines can
    share them. Returns one row per table with whether it was created now.
    """
    specs = [("depots", schemas.DEPOTS), ("delivery_orders", schemas.ORDERS),
             ("drones", schemas.DRONES)]
    return _create_tables(spark, location, database, specs, partition_by=None)


def create_log_table(spark: SparkSession, location: str,
                     database: str | None = None) -> DataFrame:
    """Create the leg log partitioned by ``log_date`` when absent."""
    return _create_tables(spark, location, database,
                          [("delivery_logs", schemas.DELIVERY_LOGS)], partition_by="log_date")


def _create_tables(spark, location, database, specs, partition_by):
    rows = []
    prefix = f"`{database}`." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, schema in specs:
        existed = spark.catalog.tableExists(f"{database}.{name}" if database else name)
        part = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {prefix}`{name}` ({_ddl(schema)}) USING parquet"
            f"{part} LOCATION '{location.rstrip('/')}/{name}'"
        )
        rows.append((name, f"{location.rstrip('/')}/{name}", not existed))
    return spark.createDataFrame(rows, "table string, location string, created boolean")
