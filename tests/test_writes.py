"""Jobs that write: order intake (batch, merge and stream) and log appends.

Generated order ids cannot be stated in SQL, so every other column is
compared with DuckDB as a multiset, and the ids are checked for uniqueness
and for not clashing with stored orders.
"""

import pytest

from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from conftest import data_root
from terraroute.plans import queries as Q

ORDER_FIELDS = ["customer_id", "store_name", "pickup_lat", "pickup_lon", "dropoff_lat",
                "dropoff_lon", "depot_id", "created_at", "status"]

NULL_DEPOT = "coalesce(depot_id, 'depot-001')"

AS_ORDER = """customer_id, store_name, pickup_lat, pickup_lon, dropoff_lat, dropoff_lon,
              {depot} AS depot_id, submitted_at AS created_at, 'pending' AS status"""


def _ids_are_new(df, path):
    ids = [r["order_id"] for r in df.select("order_id").collect()]
    assert all(ids) and len(ids) == len(set(ids))
    stored = {r[0] for r in duck(path).sql("SELECT order_id FROM delivery_orders").fetchall()}
    assert not stored & set(ids)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_orders_insert_adds_every_message(spark, data):
    path = f"{data_root()}/{data}"
    got = Q.orders_insert(spark, path)
    sql = f"SELECT {AS_ORDER.format(depot=NULL_DEPOT)} FROM order_submissions"
    assert_same_rows(rows_of_spark(got, ORDER_FIELDS), rows_of_duck(duck(path), sql, ORDER_FIELDS))
    _ids_are_new(got, path)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_upsert_keeps_orders_and_adds_unmatched_messages_once(spark, data):
    path = f"{data_root()}/{data}"
    con = duck(path)
    after = Q.upsert_orders_from_intake(spark, path)
    cols = ["order_id"] + ORDER_FIELDS
    stored = rows_of_duck(con, "SELECT * FROM delivery_orders", cols)
    stored_ids = {r[0] for r in stored}
    kept = [r for r in rows_of_spark(after, cols) if r[0] in stored_ids]
    assert_same_rows(kept, stored)
    added = after.where(~after["order_id"].isin(*stored_ids))
    same = " AND ".join(f"o.{k} IS NOT DISTINCT FROM m.{k}" for k in
                        ["customer_id", "store_name", "pickup_lat", "pickup_lon",
                         "dropoff_lat", "dropoff_lon"])
    sql = f"""
        SELECT {AS_ORDER.format(depot=NULL_DEPOT)}
        FROM (SELECT DISTINCT * FROM order_submissions) m
        WHERE NOT EXISTS (SELECT 1 FROM delivery_orders o
                          WHERE {same} AND o.created_at IS NOT DISTINCT FROM m.submitted_at)"""
    assert_same_rows(rows_of_spark(added, ORDER_FIELDS), rows_of_duck(con, sql, ORDER_FIELDS))
    _ids_are_new(added, path)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_log_append_keeps_ids_and_dates_each_row(spark, data):
    path = f"{data_root()}/{data}"
    got = Q.log_append(spark, path)
    cols = got.columns
    sql = """SELECT * REPLACE (CAST("timestamp" AS DATE) AS log_date) FROM delivery_logs"""
    assert_same_rows(rows_of_spark(got, cols), rows_of_duck(duck(path), sql, cols))
