"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terraroute.session import scratch_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One raw table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared checkpoint folder and read it back.

    Later steps start from the stored rows: lineage stays short, and a lost
    executor costs only the tasks it was running.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
