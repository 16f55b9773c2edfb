import datetime as dt

from terraroute import schemas
from terraroute.session import scratch_path
from terraroute.streaming import fleet_map


def test_late_and_repeated_records_keep_the_newest_place(spark, monkeypatch):
    monkeypatch.setattr(fleet_map, "BATCHES_PER_REWRITE", 2)
    work = scratch_path(spark, "map")
    at = lambda day: dt.datetime(2026, 3, day)

    def log(*legs):
        rows = [{"drone_id": d, "flight_id": f, "leg_type": leg, "timestamp": at(day), "end_lat": lat, "end_lon": 1.0}
                for d, f, leg, day, lat in legs]
        named = [tuple(r.get(c) for c in schemas.DELIVERY_LOGS.names) for r in rows]
        spark.createDataFrame(named, schemas.DELIVERY_LOGS).coalesce(1).write.mode("append").parquet(f"{work}/logs")

    def run():
        fleet_map.run_fleet_map(spark, f"{work}/logs", f"{work}/places", f"{work}/checkpoint")
        return {r["drone_id"]: (r["flight_id"], r["last_seen"].day, r["lat"]) for r in fleet_map.current_places(spark, f"{work}/places").collect()}

    log(("a", "f1", "leg1", 5, 1.0), ("a", "f2", "leg2", 5, 2.0), ("b", "f3", "leg1", 5, None), ("c", "f4", "leg1", 5, float("nan")))
    assert run() == {"a": ("f2", 5, 2.0)}
    log(("a", "f0", "leg3", 1, 9.0), ("b", "f5", "leg1", 2, 3.0))
    assert run() == {"a": ("f2", 5, 2.0), "b": ("f5", 2, 3.0)}
    assert spark.read.parquet(f"{work}/places").count() == 2
    log(("a", "f2", "leg2", 5, 2.0), ("b", "f6", "leg1", 3, 4.0))
    assert run() == run() == {"a": ("f2", 5, 2.0), "b": ("f6", 3, 4.0)}
