"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Elevation NaNs are tested through their text form: DuckDB folds ``isnan`` on
a Parquet column to false when the column statistics record no NaN.

Each constant computes what the query of the same name returns, over views
named after the raw tables. Tests compare the Spark queries with them.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

with open(os.path.join(_HERE, "terrain_slope.sql")) as _f:
    # Sobel gradients and slope per raster cell.
    TERRAIN_SLOPE = _f.read()

# Movement cost per cell: the slope scaled to 1..10 against each raster's
# steepest cell (1 everywhere on a flat raster).
COST_SURFACE_FULL = f"""
WITH slope AS ({TERRAIN_SLOPE}),
peak AS (SELECT raster_id, max(slope) AS mx FROM slope GROUP BY raster_id)
SELECT s.raster_id, s.r, s.c, s.slope,
       CASE WHEN p.mx > 0 THEN 1 + 9 * s.slope / p.mx ELSE 1e0 END AS cost
FROM slope s JOIN peak p USING (raster_id)
"""

BUILD_COST_SURFACE = f"SELECT raster_id, r, c, slope, cost FROM ({COST_SURFACE_FULL})"

PASSABLE_CELLS = f"""
SELECT s.raster_id, s.r, s.c, s.cost FROM ({COST_SURFACE_FULL}) s
WHERE s.cost IS NOT NULL AND NOT s.cost >= 100
  AND EXISTS (SELECT 1 FROM terrain_cells t
              WHERE t.raster_id = s.raster_id AND t.r = s.r AND t.c = s.c)
"""

GRID_EDGES = f"""
WITH p AS ({PASSABLE_CELLS}),
mv AS (SELECT * FROM (VALUES (-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1))
       v(dr, dc))
SELECT p.raster_id, CAST(p.r - mv.dr AS INTEGER) AS src_r, CAST(p.c - mv.dc AS INTEGER) AS src_c,
       p.r AS dst_r, p.c AS dst_c,
       CASE WHEN mv.dr <> 0 AND mv.dc <> 0 THEN p.cost * 1.414e0 ELSE p.cost END AS weight
FROM p JOIN terrain_meta m USING (raster_id), mv
WHERE p.r - mv.dr >= 0 AND p.r - mv.dr < m.height AND p.c - mv.dc >= 0 AND p.c - mv.dc < m.width
"""

COST_SURFACE = f"SELECT raster_id, r, c, cost FROM ({COST_SURFACE_FULL})"

COST_HISTOGRAM = f"""
SELECT raster_id, CAST(least(floor(cost), 9) AS INTEGER) AS bin, count(*) AS cells,
       avg(cost) AS mean_cost
FROM ({COST_SURFACE_FULL}) GROUP BY ALL
"""

PENDING_ORDERS = "SELECT * FROM delivery_orders WHERE status = 'pending'"

LATEST_ORDERS = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, order_id) AS INTEGER) AS rank, *
FROM delivery_orders ORDER BY created_at DESC, order_id LIMIT 5
"""

ORDER_STATUS_COUNTS = """
SELECT status, lower(trim(status)) AS status_norm, count(*) AS orders
FROM delivery_orders GROUP BY status
"""

DEPOT_ORDER_LOAD = """
SELECT coalesce(depot_id, 'depot-001') AS depot_id, CAST(created_at AS DATE) AS day,
       count(*) AS orders,
       count(*) FILTER (WHERE lower(trim(status)) = 'pending') AS pending,
       count(*) FILTER (WHERE lower(trim(status)) = 'delivered') AS delivered,
       count(*) FILTER (WHERE status IS NULL OR lower(trim(status)) NOT IN ('pending', 'delivered'))
           AS other
FROM delivery_orders GROUP BY 1, 2
"""

STORE_ORDER_RANKING = """
WITH s AS (SELECT trim(store_name) AS store_name, count(*) AS orders
           FROM delivery_orders WHERE store_name IS NOT NULL GROUP BY 1),
     t AS (SELECT count(*) AS n FROM delivery_orders)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, store_name) AS INTEGER) AS rank,
       store_name, orders, orders / n AS share
FROM s, t ORDER BY orders DESC, store_name LIMIT 10
"""

RASTER_EXTENT = """
SELECT raster_id,
       least(x0, x0 + width * dx, x0 + height * rx, x0 + width * dx + height * rx) AS "left",
       greatest(x0, x0 + width * dx, x0 + height * rx, x0 + width * dx + height * rx) AS "right",
       least(y0, y0 + width * ry, y0 + height * dy, y0 + width * ry + height * dy) AS bottom,
       greatest(y0, y0 + width * ry, y0 + height * dy, y0 + width * ry + height * dy) AS top
FROM terrain_meta
"""

RASTER_SCAN = """
SELECT DISTINCT c.raster_id, c.r, c.c, CAST(c.value AS DOUBLE) AS value, m.height, m.width,
       m.x0, m.dx, m.y0, m.dy, m.nodata
FROM terrain_cells c JOIN terrain_meta m USING (raster_id)
"""

MASK_NODATA = """
SELECT DISTINCT c.raster_id, c.r, c.c,
       CASE WHEN CAST(c.value AS VARCHAR) IN ('nan', '-nan') OR CAST(c.value AS DOUBLE) = m.nodata THEN NULL
            ELSE CAST(c.value AS DOUBLE) END AS value
FROM terrain_cells c LEFT JOIN terrain_meta m USING (raster_id)
"""

RASTER_SUMMARY = """
WITH per AS (
    SELECT raster_id, r, c, count(*) AS copies, any_value(value) AS value
    FROM terrain_cells GROUP BY ALL
), j AS (
    SELECT p.*, m.height, m.width, m.nodata,
           (p.r >= 0 AND p.r < m.height AND p.c >= 0 AND p.c < m.width) AS inside
    FROM per p JOIN terrain_meta m USING (raster_id)
), s AS (
    SELECT raster_id,
           count(*) FILTER (WHERE inside) AS present,
           sum(copies - 1) AS repeated,
           count(*) FILTER (WHERE inside AND NOT CAST(value AS VARCHAR) IN ('nan', '-nan') AND value = nodata) AS nodata,
           count(*) FILTER (WHERE inside AND CAST(value AS VARCHAR) IN ('nan', '-nan')) AS nan,
           min(CAST(value AS DOUBLE)) FILTER (WHERE inside AND NOT CAST(value AS VARCHAR) IN ('nan', '-nan') AND value <> nodata)
               AS min_value,
           max(CAST(value AS DOUBLE)) FILTER (WHERE inside AND NOT CAST(value AS VARCHAR) IN ('nan', '-nan') AND value <> nodata)
               AS max_value
    FROM j GROUP BY raster_id
)
SELECT m.raster_id, CAST(m.height AS BIGINT) * m.width AS expected,
       coalesce(s.present, 0) AS present,
       CAST(m.height AS BIGINT) * m.width - coalesce(s.present, 0) AS missing,
       CAST(coalesce(s.repeated, 0) AS BIGINT) AS repeated, coalesce(s.nodata, 0) AS nodata,
       coalesce(s.nan, 0) AS nan, s.min_value, s.max_value
FROM terrain_meta m LEFT JOIN s USING (raster_id)
"""

FLEET_SCAN = """
SELECT manifest_id, CAST(i - 1 AS INTEGER) AS position, d.id AS drone_id, d.model, d.speed_mps,
       d.capacity_kg, d.range_km
FROM (SELECT manifest_id, unnest(drones) AS d, generate_subscripts(drones, 1) AS i
      FROM barn_manifests)
"""

LOAD_FLEET = f"""
WITH l AS ({FLEET_SCAN}), f AS (SELECT * FROM l WHERE drone_id IS NOT NULL),
first AS (
    SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY drone_id
                                                ORDER BY manifest_id, position) = 1
),
v AS (
    SELECT drone_id, count(DISTINCT (model, speed_mps, capacity_kg, range_km)) AS variants
    FROM f GROUP BY drone_id
)
SELECT row_number() OVER (ORDER BY manifest_id, position, drone_id) - 1 AS pos,
       drone_id, model, speed_mps, capacity_kg, range_km, variants > 1 AS conflict
FROM first JOIN v USING (drone_id)
"""

ORDERS_TO_DELIVERIES = """
SELECT row_number() OVER (ORDER BY created_at, order_id) - 1 AS pos, order_id,
       {'name': store_name, 'lat': pickup_lat, 'lon': pickup_lon} AS pickup,
       {'name': customer_id, 'lat': dropoff_lat, 'lon': dropoff_lon} AS dropoff
FROM delivery_orders WHERE status = 'pending'
"""

ASSIGN_DRONES = f"""
SELECT d.pos, d.order_id, f.drone_id, f.speed_mps
FROM ({ORDERS_TO_DELIVERIES}) d JOIN ({LOAD_FLEET}) f USING (pos)
"""

HUB_SCAN = "SELECT name, lat, lon FROM depots WHERE depot_id = 'depot-001'"

EXPAND_LEGS = f"""
WITH a AS ({ASSIGN_DRONES}), d AS ({ORDERS_TO_DELIVERIES}),
h AS (SELECT {{'name': name, 'lat': lat, 'lon': lon}} AS hub FROM depots WHERE depot_id = 'depot-001'),
p AS (SELECT a.order_id, a.drone_id, a.speed_mps, d.pickup, d.dropoff, h.hub
      FROM a JOIN d USING (order_id), h)
SELECT order_id || '-leg1' AS route_id, order_id, drone_id, 1 AS leg_number, hub AS origin,
       pickup AS dest, speed_mps FROM p
UNION ALL
SELECT order_id || '-leg2', order_id, drone_id, 2, pickup, dropoff, speed_mps FROM p
UNION ALL
SELECT order_id || '-leg3', order_id, drone_id, 3, dropoff, hub, speed_mps FROM p
"""

GEO_TO_CELL = """
WITH m AS (SELECT * FROM terrain_meta ORDER BY raster_id LIMIT 1),
p AS (
    SELECT order_id, 'pickup' AS kind, pickup_lat AS lat, pickup_lon AS lon FROM delivery_orders
    UNION ALL
    SELECT order_id, 'dropoff', dropoff_lat, dropoff_lon FROM delivery_orders
),
c AS (
    SELECT order_id, kind,
           CASE WHEN lat IS NULL OR isnan(lat) THEN NULL
                ELSE CAST(floor((lat - m.y0) / m.dy) AS BIGINT) END AS r,
           CASE WHEN lon IS NULL OR isnan(lon) THEN NULL
                ELSE CAST(floor((lon - m.x0) / m.dx) AS BIGINT) END AS c,
           m.height, m.width
    FROM p, m
)
SELECT order_id, kind, r, c,
       coalesce(r >= 0 AND r < height AND c >= 0 AND c < width, false) AS in_bounds
FROM c
"""

PATH_SCAN = """
SELECT doc_path, CAST(i - 1 AS INTEGER) AS seq, cell[1] AS r, cell[2] AS c,
       transform[1] AS x0, transform[2] AS dx, transform[4] AS y0, transform[6] AS dy
FROM (SELECT doc_path, transform, unnest(path) AS cell, generate_subscripts(path, 1) AS i
      FROM path_documents)
"""

CELL_TO_GEO = """
SELECT doc_path, CAST(i - 1 AS INTEGER) AS seq, cell[1] AS r, cell[2] AS c,
       transform[4] + (cell[2] + 0.5) * transform[5] + (cell[1] + 0.5) * transform[6] AS lat,
       transform[1] + (cell[2] + 0.5) * transform[2] + (cell[1] + 0.5) * transform[3] AS lon
FROM (SELECT doc_path, transform, unnest(path) AS cell, generate_subscripts(path, 1) AS i
      FROM path_documents)
"""

SIMPLIFY_PATHS = f"""
WITH p AS ({PATH_SCAN}),
s AS (
    SELECT doc_path, seq, r, c,
           lag(r) OVER w AS pr, lag(c) OVER w AS pc, lead(r) OVER w AS nr, lead(c) OVER w AS nc
    FROM p WINDOW w AS (PARTITION BY doc_path ORDER BY seq)
)
SELECT doc_path, seq, r, c FROM s
WHERE pr IS NULL OR nr IS NULL OR NOT (r - pr = nr - r AND c - pc = nc - c)
"""

DELIVERIES_SCAN = """
SELECT manifest_id, CAST(i - 1 AS INTEGER) AS pos, d.pickup AS pickup, d.dropoff AS dropoff
FROM (SELECT manifest_id, unnest(deliveries) AS d, generate_subscripts(deliveries, 1) AS i
      FROM delivery_manifests)
"""

DEDUPE_LEG_LOG = """
SELECT flight_id, drone_id, leg_type, start_lat, start_lon, end_lat, end_lon, cost, path_length,
       duration_seconds, "timestamp", log_date
FROM delivery_logs
QUALIFY row_number() OVER (
    PARTITION BY drone_id, leg_type, start_lat, start_lon, end_lat, end_lon, cost, path_length,
                 duration_seconds
    ORDER BY "timestamp", flight_id) = 1
"""

DAILY_DRONE_ACTIVITY = f"""
SELECT drone_id, log_date, count(*) AS legs, count(*) FILTER (WHERE leg_type = 'leg2') AS deliveries,
       sum(cost) AS total_cost, CAST(sum(path_length) AS BIGINT) AS total_cells,
       sum(duration_seconds) FILTER (WHERE NOT isnan(duration_seconds)) AS total_duration
FROM ({DEDUPE_LEG_LOG}) GROUP BY drone_id, log_date
"""

DELIVERED_WITHOUT_LOG = """
WITH l AS (SELECT * FROM delivery_logs WHERE leg_type = 'leg2'),
d AS (SELECT * FROM delivery_orders WHERE lower(trim(status)) = 'delivered')
SELECT DISTINCT 'order_unlogged' AS kind, d.order_id AS id FROM d
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.start_lat = d.pickup_lat AND l.start_lon = d.pickup_lon
                  AND l.end_lat = d.dropoff_lat AND l.end_lon = d.dropoff_lon)
UNION
SELECT DISTINCT 'log_unmatched', l.flight_id FROM l
WHERE NOT EXISTS (SELECT 1 FROM delivery_orders o WHERE l.start_lat = o.pickup_lat
                  AND l.start_lon = o.pickup_lon AND l.end_lat = o.dropoff_lat
                  AND l.end_lon = o.dropoff_lon)
"""

STALE_DRONES = """
SELECT drone_id, depot_id, lower(trim(status)) AS status_norm,
       epoch_us(TIMESTAMP '2026-07-01 00:00:00' - last_heartbeat) / 3600e6 AS age_hours
FROM drones
WHERE (last_heartbeat IS NULL OR last_heartbeat < TIMESTAMP '2026-06-30 00:00:00')
  AND coalesce(lower(trim(status)) NOT IN ('offline', 'maintenance'), true)
"""

RECONCILE_FLEET_REGISTRY = f"""
WITH l AS (SELECT DISTINCT drone_id FROM ({FLEET_SCAN}) WHERE drone_id IS NOT NULL)
SELECT drone_id, 'not_registered' AS problem FROM l
WHERE drone_id NOT IN (SELECT drone_id FROM drones)
UNION ALL
SELECT drone_id, 'not_in_fleet' FROM drones WHERE drone_id NOT IN (SELECT drone_id FROM l)
UNION ALL
SELECT drone_id, 'conflict' FROM ({LOAD_FLEET}) WHERE conflict
"""

FLEET_CAPACITY_BY_DEPOT = f"""
SELECT d.depot_id, lower(trim(d.status)) AS status_norm, count(*) AS drones,
       sum(f.capacity_kg) AS capacity_kg, max(f.range_km) AS max_range_km
FROM drones d LEFT JOIN ({LOAD_FLEET}) f USING (drone_id) GROUP BY 1, 2
"""

DROPOFF_DEMAND_GRID = """
WITH c AS (
    SELECT m.raster_id, o.status,
           CAST(floor((o.dropoff_lat - m.y0) / m.dy) AS BIGINT) AS r,
           CAST(floor((o.dropoff_lon - m.x0) / m.dx) AS BIGINT) AS c, m.height, m.width
    FROM delivery_orders o, terrain_meta m
    WHERE o.dropoff_lat IS NOT NULL AND o.dropoff_lon IS NOT NULL
      AND NOT isnan(o.dropoff_lat) AND NOT isnan(o.dropoff_lon)
)
SELECT raster_id, r, c, count(*) AS orders, count(*) FILTER (WHERE status = 'pending') AS pending
FROM c WHERE r >= 0 AND r < height AND c >= 0 AND c < width GROUP BY 1, 2, 3
"""

SAMPLE_LATTICE = """
WITH b AS (
    SELECT regexp_extract(depot_id, '^depot-(.{2})', 1) AS region, min(lat) AS min_lat,
           max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
    FROM depots WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    GROUP BY 1
), i AS (
    SELECT *, unnest(range(CAST(ceil((max_lat + 0.001 - min_lat) / 0.001) AS BIGINT))) AS i FROM b
), j AS (
    SELECT *, unnest(range(CAST(ceil((max_lon + 0.001 - min_lon) / 0.001) AS BIGINT))) AS j FROM i
)
SELECT region, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, min_lat + i * 0.001e0 AS lat,
       min_lon + j * 0.001e0 AS lon
FROM j
"""

SAMPLE_ELEVATION = """
WITH m AS (SELECT * FROM terrain_meta ORDER BY raster_id LIMIT 1),
p AS (
    SELECT 'depot' AS kind, depot_id AS id, lat, lon FROM depots
    UNION ALL SELECT 'pickup', order_id, pickup_lat, pickup_lon FROM delivery_orders
    UNION ALL SELECT 'dropoff', order_id, dropoff_lat, dropoff_lon FROM delivery_orders
),
c AS (
    SELECT kind, id,
           CASE WHEN lat IS NULL OR isnan(lat) OR lon IS NULL OR isnan(lon) THEN NULL
                ELSE CAST(floor((lat - m.y0) / m.dy) AS BIGINT) END AS r,
           CASE WHEN lat IS NULL OR isnan(lat) OR lon IS NULL OR isnan(lon) THEN NULL
                ELSE CAST(floor((lon - m.x0) / m.dx) AS BIGINT) END AS c,
           m.raster_id
    FROM p, m
),
v AS (SELECT DISTINCT raster_id, r, c, value FROM terrain_cells)
SELECT kind, id,
       CASE WHEN v.value IS NULL OR CAST(v.value AS VARCHAR) IN ('nan', '-nan') THEN -9999e0 ELSE CAST(v.value AS DOUBLE) END
           AS elevation
FROM c LEFT JOIN v ON v.raster_id = c.raster_id AND v.r = c.r AND v.c = c.c
"""

VALIDATE_PATH_DOCUMENTS = """
WITH d AS (
    SELECT doc_path, path, transform,
           path IS NULL OR len(path) = 0 AS empty,
           transform IS NULL OR len(transform) <> 6
               OR len(list_filter(transform, lambda x: x IS NULL OR isnan(x))) > 0 AS no_transform,
           len(list_filter(path, lambda p: p IS NULL OR len(p) <> 2
                           OR len(list_filter(p, lambda v: v IS NULL)) > 0)) > 0 AS bad_cell,
           len(list_filter(range(1, len(path)),
                           lambda i: greatest(abs(path[i + 1][1] - path[i][1]),
                                         abs(path[i + 1][2] - path[i][2])) <> 1)) > 0 AS not_adjacent,
           len(list_distinct(path)) < len(path) AS revisit
    FROM path_documents
)
SELECT doc_path,
       CASE WHEN empty THEN 'empty' WHEN no_transform THEN 'no_transform'
            WHEN bad_cell THEN 'bad_cell' WHEN not_adjacent THEN 'not_adjacent'
            WHEN revisit THEN 'revisit' END AS reason
FROM d WHERE empty OR no_transform OR bad_cell OR not_adjacent OR revisit
"""

VALIDATE_ORDERS = """
WITH o AS (
    SELECT *,
           pickup_lat IS NULL OR pickup_lon IS NULL OR dropoff_lat IS NULL OR dropoff_lon IS NULL
           OR CAST(pickup_lat AS VARCHAR) IN ('nan', '-nan') OR CAST(pickup_lon AS VARCHAR) IN ('nan', '-nan')
           OR CAST(dropoff_lat AS VARCHAR) IN ('nan', '-nan') OR CAST(dropoff_lon AS VARCHAR) IN ('nan', '-nan')
           AS missing
    FROM delivery_orders
),
placed AS (
    SELECT o.order_id,
           EXISTS (SELECT 1 FROM terrain_meta m
                   WHERE floor((o.pickup_lat - m.y0) / m.dy) >= 0 AND floor((o.pickup_lat - m.y0) / m.dy) < m.height
                     AND floor((o.pickup_lon - m.x0) / m.dx) >= 0 AND floor((o.pickup_lon - m.x0) / m.dx) < m.width)
               AS pickup_on,
           EXISTS (SELECT 1 FROM terrain_meta m
                   WHERE floor((o.dropoff_lat - m.y0) / m.dy) >= 0 AND floor((o.dropoff_lat - m.y0) / m.dy) < m.height
                     AND floor((o.dropoff_lon - m.x0) / m.dx) >= 0 AND floor((o.dropoff_lon - m.x0) / m.dx) < m.width)
               AS dropoff_on
    FROM o WHERE NOT o.missing
),
checked AS (
    SELECT o.order_id,
           CASE WHEN o.status IS NULL OR o.status NOT IN ('pending', 'delivered') THEN 'bad_status'
                WHEN o.missing THEN 'missing_coordinate'
                WHEN NOT (p.pickup_on AND p.dropoff_on) THEN 'off_raster'
                WHEN o.depot_id IS NOT NULL AND o.depot_id NOT IN (SELECT depot_id FROM depots)
                    THEN 'unknown_depot'
           END AS reason
    FROM o LEFT JOIN placed p USING (order_id)
)
SELECT order_id, reason FROM checked WHERE reason IS NOT NULL
"""

POINT_BOUNDS = f"""
WITH g AS ({CELL_TO_GEO}),
b AS (
    SELECT doc_path, min(lat) AS a, max(lat) AS b, min(lon) AS x, max(lon) AS y
    FROM g WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY doc_path
)
SELECT doc_path, a - 0.2e0 * (b - a) AS min_lat, b + 0.2e0 * (b - a) AS max_lat,
       x - 0.2e0 * (y - x) AS min_lon, y + 0.2e0 * (y - x) AS max_lon
FROM b
"""

LEG_METRICS_METRES = f"""
WITH d AS ({DEDUPE_LEG_LOG}), f AS ({LOAD_FLEET}),
j AS (
    SELECT d.flight_id, d.drone_id, d.start_lat, d.start_lon, d.end_lat, d.end_lon,
           CASE WHEN f.speed_mps <> 0 THEN f.speed_mps END AS speed
    FROM d LEFT JOIN f USING (drone_id)
),
m AS (
    SELECT *, CASE WHEN start_lat + start_lon + end_lat + end_lon IS NOT NULL THEN
           2 * 6371008.8e0 * asin(sqrt(least(
               pow(sin(radians(end_lat - start_lat) / 2), 2)
               + cos(radians(start_lat)) * cos(radians(end_lat))
                 * pow(sin(radians(end_lon - start_lon) / 2), 2), 1e0))) END AS metres
    FROM j
)
SELECT flight_id, drone_id, metres, speed AS speed_mps, metres / speed AS seconds FROM m
"""

GEOREFERENCE = f"""
WITH s AS ({SAMPLE_LATTICE}),
m AS (SELECT * FROM terrain_meta ORDER BY raster_id LIMIT 1),
c AS (
    SELECT s.region, s.i, s.j, s.lat, s.lon, m.raster_id, m.height, m.width,
           CAST(floor((s.lat - m.y0) / m.dy) AS BIGINT) AS r,
           CAST(floor((s.lon - m.x0) / m.dx) AS BIGINT) AS c
    FROM s, m
),
v AS (SELECT DISTINCT raster_id, r, c, value FROM terrain_cells),
e AS (
    SELECT c.region, c.i, c.j, c.lat, c.lon,
           CASE WHEN c.r >= 0 AND c.r < c.height AND c.c >= 0 AND c.c < c.width
                     AND v.value IS NOT NULL AND NOT CAST(v.value AS VARCHAR) IN ('nan', '-nan')
                THEN CAST(v.value AS DOUBLE) ELSE -9999e0 END AS elevation
    FROM c LEFT JOIN v ON v.raster_id = c.raster_id AND v.r = c.r AND v.c = c.c
),
g AS (SELECT region, max(i) + 1 AS h, min(lon) AS x0, max(lat) AS y0 FROM e GROUP BY region)
SELECT e.region, CAST(g.h - 1 - e.i AS INTEGER) AS r, CAST(e.j AS INTEGER) AS c,
       e.elevation AS value, g.x0, g.y0, 0.001e0 AS dx, -0.001e0 AS dy
FROM e JOIN g USING (region)
"""

ROUTE_COST_LOWER_BOUND = f"""
WITH m AS (SELECT * FROM terrain_meta ORDER BY raster_id LIMIT 1),
h AS (SELECT lat, lon FROM depots WHERE depot_id = 'depot-001'),
o AS (SELECT * FROM delivery_orders WHERE status = 'pending'),
legs AS (
    SELECT o.order_id || '-leg1' AS route_id, h.lat AS slat, h.lon AS slon,
           o.pickup_lat AS glat, o.pickup_lon AS glon FROM o, h
    UNION ALL
    SELECT order_id || '-leg2', pickup_lat, pickup_lon, dropoff_lat, dropoff_lon FROM o
    UNION ALL
    SELECT o.order_id || '-leg3', o.dropoff_lat, o.dropoff_lon, h.lat, h.lon FROM o, h
),
cells AS (
    SELECT route_id,
           CASE WHEN slat IS NULL OR isnan(slat) THEN NULL ELSE CAST(floor((slat - m.y0) / m.dy) AS BIGINT) END AS sr,
           CASE WHEN slon IS NULL OR isnan(slon) THEN NULL ELSE CAST(floor((slon - m.x0) / m.dx) AS BIGINT) END AS sc,
           CASE WHEN glat IS NULL OR isnan(glat) THEN NULL ELSE CAST(floor((glat - m.y0) / m.dy) AS BIGINT) END AS gr,
           CASE WHEN glon IS NULL OR isnan(glon) THEN NULL ELSE CAST(floor((glon - m.x0) / m.dx) AS BIGINT) END AS gc,
           m.height, m.width
    FROM legs, m
),
least_cost AS (
    SELECT min(cost) AS mc FROM ({COST_SURFACE_FULL})
    WHERE raster_id = (SELECT raster_id FROM m)
)
SELECT route_id,
       mc * (greatest(abs(gr - sr), abs(gc - sc)) + 0.414e0 * least(abs(gr - sr), abs(gc - sc))) AS bound
FROM cells, least_cost
WHERE sr >= 0 AND sr < height AND sc >= 0 AND sc < width
  AND gr >= 0 AND gr < height AND gc >= 0 AND gc < width
"""

LOG_COLUMNS_SQL = """flight_id, drone_id, leg_type, start_lat, start_lon, end_lat, end_lon, cost,
       path_length, duration_seconds, "timestamp\""""

COMPACT_LOG_PARTITIONS = f"SELECT {LOG_COLUMNS_SQL}, log_date FROM delivery_logs"

INGEST_LEG_LOG = f"""
SELECT DISTINCT {LOG_COLUMNS_SQL}, CAST("timestamp" AS DATE) AS log_date FROM delivery_logs
"""

RASTER_WRITE = "SELECT DISTINCT raster_id, r, c, value FROM terrain_cells"

PATH_WRITE = """
SELECT doc_path,
       nullif(regexp_extract(doc_path, 'runs/([^/]+)/', 1), '') AS run,
       nullif(regexp_extract(doc_path, '([^/]+)_leg([0-9]+)_path[.]json$', 1), '') AS drone_id,
       CAST(nullif(regexp_extract(doc_path, '_leg([0-9]+)_path[.]json$', 1), '') AS INTEGER) AS leg,
       path, transform
FROM path_documents WHERE path IS NOT NULL
"""

PRICE_SAVED_PATHS = f"""
WITH cs AS ({COST_SURFACE_FULL}),
d AS (
    SELECT p.doc_path, p.path, m.raster_id, m.height, m.width
    FROM path_documents p LEFT JOIN terrain_meta m
      ON m.x0 = p.transform[1] AND m.dx = p.transform[2]
     AND m.y0 = p.transform[4] AND m.dy = p.transform[6]
),
ok AS (
    SELECT *, raster_id IS NOT NULL AND len(path) > 0
              AND len(list_filter(path, lambda x: x IS NULL OR len(x) <> 2 OR x[1] IS NULL
                                  OR x[2] IS NULL OR x[1] < 0 OR x[1] >= height
                                  OR x[2] < 0 OR x[2] >= width)) = 0
              AND len(list_filter(range(1, len(path)),
                                  lambda i: greatest(abs(path[i + 1][1] - path[i][1]),
                                                     abs(path[i + 1][2] - path[i][2])) <> 1)) = 0
              AS good
    FROM d
),
steps AS (
    SELECT doc_path, raster_id, path[i][1] AS r, path[i][2] AS c,
           path[i][1] <> path[i - 1][1] AND path[i][2] <> path[i - 1][2] AS diag
    FROM (SELECT doc_path, raster_id, path, unnest(range(2, len(path) + 1)) AS i FROM ok WHERE good)
),
priced AS (
    SELECT s.doc_path, sum(CASE WHEN s.diag THEN cs.cost * 1.414e0 ELSE cs.cost END) AS cost
    FROM steps s LEFT JOIN cs ON cs.raster_id = s.raster_id AND cs.r = s.r AND cs.c = s.c
    GROUP BY s.doc_path
)
SELECT o.doc_path, CAST(len(o.path) AS INTEGER) AS cells,
       CASE WHEN o.good THEN coalesce(p.cost, 0e0) END AS cost
FROM ok o LEFT JOIN priced p USING (doc_path)
"""


DEPOT_REBALANCE_REPORT = """
WITH rows AS (
    SELECT depot_id, true AS known, is_active, 0 AS pending, 0 AS idle FROM depots
    UNION ALL SELECT coalesce(depot_id, 'depot-001'), false, NULL, 1, 0 FROM delivery_orders WHERE status = 'pending'
    UNION ALL SELECT depot_id, false, NULL, 0, 1 FROM drones WHERE lower(trim(status)) = 'idle')
SELECT depot_id, bool_or(known) AS known, bool_or(is_active) AS is_active, CAST(sum(pending) AS BIGINT) AS pending,
       CAST(sum(idle) AS BIGINT) AS idle, CAST(sum(pending) - sum(idle) AS BIGINT) AS shortage
FROM rows GROUP BY depot_id
"""

# The earliest flight between exactly an order's places, at or after its creation.
ORDER_LEAD_TIMES = """
WITH o AS (SELECT row_number() OVER () AS n, * FROM delivery_orders WHERE lower(trim(status)) = 'delivered'),
m AS (SELECT o.n, min({'at': l.timestamp, 'id': l.flight_id, 'drone': l.drone_id}) AS f
      FROM o JOIN delivery_logs l ON l.leg_type = 'leg2' AND l.timestamp >= o.created_at
       AND l.start_lat = o.pickup_lat AND l.start_lon = o.pickup_lon
       AND l.end_lat = o.dropoff_lat AND l.end_lon = o.dropoff_lon
      WHERE NOT isnan(o.pickup_lat) AND NOT isnan(o.pickup_lon) AND NOT isnan(o.dropoff_lat) AND NOT isnan(o.dropoff_lon)
      GROUP BY o.n)
SELECT o.order_id, o.store_name, o.depot_id, m.f.id AS flight_id, m.f.drone AS drone_id,
       (epoch_us(m.f.at) - epoch_us(o.created_at)) / 60e6 AS lead_minutes
FROM o LEFT JOIN m USING (n)
"""

# Delivery legs with the same drone's last flight to their start and first flight from their end.
REBUILD_TRIPS = f"""
WITH l AS ({DEDUPE_LEG_LOG}),
first AS (SELECT t.flight_id, arg_min(a, (-epoch_us(a.timestamp), a.flight_id)) AS leg
          FROM l t JOIN l a ON t.leg_type = 'leg2' AND a.leg_type = 'leg1' AND a.drone_id = t.drone_id
           AND a.timestamp <= t.timestamp AND a.end_lat = t.start_lat AND a.end_lon = t.start_lon
          WHERE NOT isnan(t.start_lat) AND NOT isnan(t.start_lon) GROUP BY ALL),
last AS (SELECT t.flight_id, arg_min(a, (epoch_us(a.timestamp), a.flight_id)) AS leg
         FROM l t JOIN l a ON t.leg_type = 'leg2' AND a.leg_type = 'leg3' AND a.drone_id = t.drone_id
          AND a.timestamp >= t.timestamp AND a.start_lat = t.end_lat AND a.start_lon = t.end_lon
         WHERE NOT isnan(t.end_lat) AND NOT isnan(t.end_lon) GROUP BY ALL),
trips AS (SELECT t.flight_id, t.drone_id, first.leg.flight_id AS leg1_id, last.leg.flight_id AS leg3_id,
                 first.leg.cost + t.cost + last.leg.cost AS total
          FROM l t LEFT JOIN first USING (flight_id) LEFT JOIN last USING (flight_id) WHERE t.leg_type = 'leg2')
SELECT flight_id, drone_id, CASE WHEN leg1_id IS NOT NULL AND leg3_id IS NOT NULL THEN 'complete' ELSE 'partial' END AS status,
       leg1_id, leg3_id, CASE WHEN NOT isnan(total) THEN total END AS total_cost FROM trips
UNION ALL
SELECT flight_id, drone_id, 'stray', NULL, NULL, NULL FROM l WHERE leg_type IN ('leg1', 'leg3')
   AND flight_id NOT IN (SELECT leg1_id FROM trips WHERE leg1_id IS NOT NULL UNION SELECT leg3_id FROM trips WHERE leg3_id IS NOT NULL)
"""

PATH_CLIMB_PROFILE = """
WITH d AS (SELECT doc_path, coalesce(len(path), 0) AS cells, path,
                  (SELECT min(raster_id) FROM terrain_meta m WHERE m.x0 = transform[1] AND m.dx = transform[2]
                     AND m.y0 = transform[4] AND m.dy = transform[6]) AS raster_id FROM path_documents),
s AS (SELECT doc_path, raster_id, unnest(path) AS cell, generate_subscripts(path, 1) AS seq FROM d),
z AS (SELECT s.doc_path, s.seq, CAST(t.value AS DOUBLE) AS v FROM s
      JOIN (SELECT DISTINCT ON (raster_id, r, c) * FROM terrain_cells) t
        ON t.raster_id = s.raster_id AND t.r = s.cell[1] AND t.c = s.cell[2] AND len(s.cell) = 2
      JOIN terrain_meta m ON m.raster_id = t.raster_id
      WHERE CAST(t.value AS VARCHAR) <> 'nan' AND t.value <> m.nodata
        AND t.r >= 0 AND t.r < m.height AND t.c >= 0 AND t.c < m.width),
k AS (SELECT *, coalesce(v - lag(v) OVER (PARTITION BY doc_path ORDER BY seq), 0) AS rise FROM z),
g AS (SELECT doc_path, count(*) AS known, sum(greatest(rise, 0)) AS climb_m, sum(greatest(-rise, 0)) AS descent_m,
             max(v) AS highest_m FROM k GROUP BY doc_path)
SELECT d.doc_path, CAST(cells AS INTEGER) AS cells, CAST(cells - coalesce(known, 0) AS INTEGER) AS unknown,
       climb_m, descent_m, highest_m FROM d LEFT JOIN g USING (doc_path)
"""

# Logged cost against the octile bound with the raster's cheapest cell, per leg type and day.
ROUTE_DETOUR_RATIO = f"""
WITH cheapest AS (SELECT raster_id, min(cost) AS least FROM ({COST_SURFACE_FULL}) GROUP BY raster_id),
l AS (SELECT flight_id, leg_type, log_date, cost, m.raster_id, m.height, m.width,
             floor((start_lat - y0) / dy) AS sr, floor((start_lon - x0) / dx) AS sc,
             floor((end_lat - y0) / dy) AS gr, floor((end_lon - x0) / dx) AS gc
      FROM ({DEDUPE_LEG_LOG}), terrain_meta m WHERE cost IS NOT NULL AND NOT isnan(cost)),
b AS (SELECT l.*, least * (greatest(abs(gr - sr), abs(gc - sc)) + 0.414e0 * least(abs(gr - sr), abs(gc - sc))) AS bound
      FROM l JOIN cheapest USING (raster_id)
      WHERE sr >= 0 AND sr < height AND gr >= 0 AND gr < height AND sc >= 0 AND sc < width AND gc >= 0 AND gc < width
      QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY raster_id) = 1)
SELECT leg_type, log_date, count(*) AS legs, sum(cost) AS total_cost, sum(bound) AS total_bound,
       sum(cost) / sum(bound) AS ratio, max(cost / bound) AS max_ratio
FROM b WHERE bound > 0 GROUP BY leg_type, log_date
"""

# Legs in the air per drone and day; busy time by merging each day's overlapping legs.
FLEET_UTILIZATION = f"""
WITH m AS ({LEG_METRICS_METRES}), d AS ({DEDUPE_LEG_LOG}),
air AS (
    SELECT m.flight_id, m.drone_id, CAST(d."timestamp" AS DATE) AS first,
           epoch_us(d."timestamp") % 86400000000 / 1e6 AS a, epoch_us(d."timestamp") % 86400000000 / 1e6 + m.seconds AS b
    FROM m JOIN d USING (flight_id)
    WHERE m.seconds > 0 AND NOT isnan(m.seconds)
      AND EXISTS (SELECT 1 FROM terrain_meta t WHERE floor((d.start_lat - t.y0) / t.dy) BETWEEN 0 AND t.height - 1
                  AND floor((d.start_lon - t.x0) / t.dx) BETWEEN 0 AND t.width - 1)
      AND EXISTS (SELECT 1 FROM terrain_meta t WHERE floor((d.end_lat - t.y0) / t.dy) BETWEEN 0 AND t.height - 1
                  AND floor((d.end_lon - t.x0) / t.dx) BETWEEN 0 AND t.width - 1)
),
days AS (
    SELECT drone_id, first + CAST(k AS INTEGER) AS day, greatest(a, k * 86400) - k * 86400 AS a, least(b, (k + 1) * 86400) - k * 86400 AS b
    FROM (SELECT *, unnest(range(0, CAST(floor(b / 86400) AS BIGINT) + 1)) AS k FROM air)
    WHERE least(b, (k + 1) * 86400) > greatest(a, k * 86400)
),
seen AS (
    SELECT *, coalesce(max(b) OVER (PARTITION BY drone_id, day ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS until FROM days
)
SELECT drone_id, day, count(*) AS legs, sum(b - a) AS flown_s,
       sum(greatest(0, b - greatest(a, until))) AS busy_s, sum(greatest(0, b - greatest(a, until))) / 86400 AS utilization
FROM seen GROUP BY drone_id, day
"""

# The newest end point of each drone's logged legs.
TRACK_FLEET_POSITIONS = """
SELECT drone_id, flight_id, leg_type, "timestamp" AS last_seen, end_lat AS lat, end_lon AS lon FROM delivery_logs
WHERE end_lat IS NOT NULL AND NOT isnan(end_lat) AND end_lon IS NOT NULL AND NOT isnan(end_lon)
QUALIFY row_number() OVER (PARTITION BY drone_id ORDER BY "timestamp" DESC NULLS LAST, leg_type DESC NULLS LAST, flight_id DESC NULLS LAST) = 1
"""
