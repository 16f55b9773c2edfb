"""Dense positions over a global order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_positions(df: DataFrame, order_cols: list[str], name: str = "pos") -> DataFrame:
    """Add ``name`` = rank from 0 of each row in the order of ``order_cols``.

    The rows are range-partitioned and sorted on the order columns (a
    distributed sort), tagged with their partition and in-partition index, and
    materialised so both stay fixed. Per-partition counts (one row per
    partition) give each partition's starting offset. No task ever holds more
    than one range partition, unlike ``row_number()`` over an unpartitioned
    window, which moves every row to one task. The order columns should make
    the order total (end with a unique key).
    """
    tagged = (df.repartitionByRange(*order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("long"))
            .drop("_pid", "_mid", "_off", "_first"))
