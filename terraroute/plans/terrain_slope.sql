-- Sobel gradients and slope of the nodata-masked elevation, with edge cells
-- repeated beyond the border. When any of the nine inputs is missing the
-- gradients are NULL and the slope is 0.
WITH cells AS (
    SELECT DISTINCT raster_id, r, c, value FROM terrain_cells
),
grid AS (
    SELECT raster_id, height, width, nodata, unnest(range(height)) AS r FROM terrain_meta
),
grid2 AS (
    SELECT raster_id, height, width, nodata, r, unnest(range(width)) AS c FROM grid
),
z AS (
    SELECT g.raster_id, g.r, g.c,
           CASE WHEN v.value IS NULL OR CAST(v.value AS VARCHAR) IN ('nan', '-nan') OR CAST(v.value AS DOUBLE) = g.nodata
                THEN NULL ELSE CAST(v.value AS DOUBLE) END AS z
    FROM grid2 g LEFT JOIN cells v
      ON v.raster_id = g.raster_id AND v.r = g.r AND v.c = g.c
),
st AS (
    SELECT g.raster_id, g.r, g.c,
           sum(z.z * b.j * (2 - abs(a.i))) AS gx,
           sum(z.z * a.i * (2 - abs(b.j))) AS gy,
           count(z.z) AS n
    FROM grid2 g
    CROSS JOIN (VALUES (-1), (0), (1)) a(i)
    CROSS JOIN (VALUES (-1), (0), (1)) b(j)
    JOIN z ON z.raster_id = g.raster_id
          AND z.r = least(greatest(g.r + a.i, 0), g.height - 1)
          AND z.c = least(greatest(g.c + b.j, 0), g.width - 1)
    GROUP BY g.raster_id, g.r, g.c
)
SELECT raster_id, CAST(r AS INTEGER) AS r, CAST(c AS INTEGER) AS c,
       CASE WHEN n = 9 THEN gx END AS gx,
       CASE WHEN n = 9 THEN gy END AS gy,
       CASE WHEN n = 9 THEN sqrt(gx * gx + gy * gy) ELSE 0e0 END AS slope
FROM st
