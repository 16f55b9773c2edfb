"""Rewriting tables while rows are appended, after a stop, and by partition."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from terraroute import schemas
from terraroute.operators.orders import submissions_to_orders
from terraroute.plans import jobs
from terraroute.session import scratch_path

SCHEMA = StructType().add("id", LongType()).add("day", IntegerType())


def numbers(spark, start, end):
    return spark.range(start, end).withColumn("day", (F.col("id") % 3).cast("int"))


def ids(table):
    return sorted(r["id"] for r in table.collect())


def test_delivered_orders_are_noted_beside_the_table(spark):
    path = scratch_path(spark, "orders")
    orders = spark.createDataFrame([("C1", "S", 1.0, 2.0, 3.0, 4.0, None, None)], schemas.ORDER_SUBMISSIONS)
    for order_id in ("a", "b"):
        submissions_to_orders(orders, F.lit(order_id)).write.mode("append").parquet(path)
    assert jobs.waiting_orders(spark, path).count() == 2
    jobs.record_delivered(spark.createDataFrame([("a",), ("a",), ("x",)], "order_id string"), path)
    submissions_to_orders(orders, F.lit("c")).write.mode("append").parquet(path)
    status = {r["order_id"]: r["status"] for r in jobs.current_orders(spark, path).collect()}
    assert status == {"a": "delivered", "b": "pending", "c": "pending"}
    assert sorted(r["order_id"] for r in jobs.waiting_orders(spark, path).collect()) == ["b", "c"]
