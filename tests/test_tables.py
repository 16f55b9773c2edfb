"""Tables keep all their rows: rewrites, partitions, ids and broken files.

All rows are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from terraroute import schemas
from terraroute.operators import orders as O
from terraroute.plans import jobs
from terraroute.plans import queries as Q
from terraroute.session import scratch_path
from terraroute.sources import files

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def leg(flight, minutes=0, drone="d1", cost=5.0, day=0):
    t = T0 + dt.timedelta(days=day, minutes=minutes)
    return (flight, drone, "leg1", 1.0, 2.0, 3.0, 4.0, cost, 7, 1.5, t, t.date())


def folder_with_log(spark, rows):
    d = scratch_path(spark, "made-up")
    spark.createDataFrame(rows, schemas.DELIVERY_LOGS).write.parquet(f"{d}/delivery_logs.parquet")
    return d


def test_messages_a_microsecond_apart_get_their_own_ids(spark):
    rows = [("C1", "S", 1.0, 1.0, 2.0, 2.0, None, T0 + dt.timedelta(microseconds=k)) for k in (0, 1, 1)]
    msgs = spark.createDataFrame(rows, schemas.ORDER_SUBMISSIONS)
    assert msgs.select(O.message_id()).distinct().count() == 2


def stored_log(spark, monkeypatch, rows):
    paths = []
    work = Q._work_log
    monkeypatch.setattr(Q, "_work_log", lambda *a: paths.append(work(*a)) or paths[-1])
    kept = Q.dedupe_leg_log(spark, folder_with_log(spark, rows))
    stored = spark.read.schema(schemas.DELIVERY_LOGS).parquet(paths[0])
    return sorted(r[0] for r in kept.select("flight_id").collect()), sorted(
        r[0] for r in stored.select("flight_id").collect())


def test_a_date_left_without_legs_is_emptied(spark, monkeypatch):
    # f2 is a retry of f1 on the next day, the only leg of that day.
    kept, stored = stored_log(spark, monkeypatch, [leg("f1"), leg("f2", day=1), leg("f3", drone="d2", day=2)])
    assert kept == stored == ["f1", "f3"]


def test_a_clean_log_stays_as_it_is(spark, monkeypatch):
    kept, stored = stored_log(spark, monkeypatch, [leg("f1"), leg("f2", drone="d2")])
    assert kept == stored == ["f1", "f2"]


def test_one_large_date_is_written_by_several_tasks(spark):
    path = scratch_path(spark, "one-date")
    rows = spark.range(200_000).select(
        F.concat(F.lit("f"), "id").alias("flight_id"), F.expr("timestamp_ntz'2026-03-01 00:00:00'").alias("timestamp"),
        F.sha2(F.col("id").cast("string"), 512).alias("filler"), F.lit(dt.date(2026, 3, 1)).alias("log_date"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        jobs.write_partitioned(rows, path, "log_date")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    stored = spark.read.parquet(path)
    assert stored.count() == 200_000
    assert len(stored.inputFiles()) > 1


def test_raster_ids_stay_text(spark):
    cells = spark.createDataFrame([("007", 0, 0, 1.0)], "raster_id string, r int, c int, value float")
    meta = spark.createDataFrame([("007", 1)], "raster_id string, height int")
    back = jobs.save_raster_store(cells, meta, scratch_path(spark, "store"))
    assert [r["raster_id"] for r in back.collect()] == ["007"]


def test_the_log_table_has_the_rows_loaded(spark):
    d = folder_with_log(spark, [leg("f1"), leg("f2", day=1), leg("f3", day=1, minutes=1)])
    for _ in range(2):
        assert sorted(r["rows"] for r in Q.create_log_table(spark, d).collect()) == [1, 2]


def test_an_empty_delivery_file_is_an_error(spark, tmp_path):
    (tmp_path / "delivery_manifests.parquet").mkdir()
    (tmp_path / "delivery_manifests.parquet" / "a.parquet").touch()
    with pytest.raises(ValueError, match="empty file"):
        Q.deliveries_scan(spark, str(tmp_path))


def test_json_files_as_users_keep_them(spark, tmp_path):
    (tmp_path / "barn.json").write_text('{"drones": [\n {"id": "d1", "speed_mps": 12.0}]}')
    (tmp_path / "hub.json").write_text('{"name": "H", "lat": 1.5, "lon": 2.5}')
    (tmp_path / "deliveries.json").write_text(
        '{"deliveries": [{"pickup": {"name": "p", "lat": 1, "lon": 2}, "dropoff": {"name": "q", "lat": 3, "lon": 4}}]}')
    fleet = files.read_fleet_files(spark, str(tmp_path / "barn.json")).first()
    assert fleet["manifest_id"] == "barn.json" and fleet["drones"][0]["speed_mps"] == 12.0
    assert files.read_hub_file(spark, str(tmp_path / "hub.json")).first()["lon"] == 2.5
    scanned = files.deliveries_scan(files.read_delivery_files(spark, str(tmp_path / "deliveries.json"))).first()
    assert scanned["dropoff"]["name"] == "q"


def test_imported_json_files_report_what_they_held(spark, tmp_path):
    drone = '{"id": "d1", "model": " M ", "speed_mps": 12, "capacity_kg": 2.5, "range_km": 8}'
    place = '{"name": "p", "lat": 1, "lon": 2}'
    held = {
        "hub": {"whole": place, "lost": '{"name": "H", "lat": 1.5}', "nameless": '{"lat": 1, "lon": 2}'},
        "fleet": {"two": f'{{"drones": [\n{drone}, null, {{"id": "d2"}}]}}', "none": '{"drones": []}', "other": '{"drone": [1]}', "torn": '{"drones": [{'},
        "deliveries": {"one": f'{{"deliveries": [{{"pickup": {place}, "dropoff": {place}}}, {{"pickup": {place}}}]}}', "absent": "{}"},
    }
    for kind, named in held.items():
        (tmp_path / kind).mkdir()
        for name, text in named.items():
            (tmp_path / kind / f"{name}.json").write_text(text)
    folders = {kind: str(tmp_path / kind) for kind in held}
    store = scratch_path(spark, "imported")
    got = {tuple(r) for r in files.import_json_files(spark, folders, store).collect()}
    assert got == {
        ("hub", "whole.json", "ok", 1, 1), ("hub", "lost.json", "no_coordinates", 1, 0), ("hub", "nameless.json", "ok", 1, 0),
        ("fleet", "two.json", "ok", 3, 1), ("fleet", "none.json", "ok", 0, 0), ("fleet", "other.json", "no_list", 0, 0),
        ("fleet", "torn.json", "unreadable", 0, 0),
        ("deliveries", "one.json", "ok", 2, 1), ("deliveries", "absent.json", "no_list", 0, 0)}
    fleet = spark.read.parquet(f"{store}/fleet").orderBy("pos").collect()
    assert [(r["pos"], r["id"]) for r in fleet] == [(0, "d1"), (1, None), (2, "d2")] and fleet[0]["model"] == " M "
    for kind in ("hub", "deliveries"):
        (tmp_path / kind / "empty.json").touch()
        with pytest.raises(ValueError, match="empty file"):
            files.import_json_files(spark, {kind: str(tmp_path / kind)}, scratch_path(spark, "imported"))
        (tmp_path / kind / "empty.json").write_text("{}")


def test_created_tables_hold_one_load_each(spark):
    data = f"{data_root()}/sf0.001"
    for _ in range(2):
        rows = {r["table"]: r["rows"] for r in Q.create_operational_tables(spark, data).collect()}
        assert rows == {t: spark.read.parquet(f"{data}/{t}.parquet").count() for t in rows} and len(rows) == 3
