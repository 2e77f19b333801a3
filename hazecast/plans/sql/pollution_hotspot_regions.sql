WITH RECURSIVE cells AS (
    SELECT floor(latitude / 0.25)::INT AS lat_cell,
           floor(if(longitude = 180, -180, longitude) / 0.25)::INT AS lon_cell,
           avg(value) AS mean_value, [lat_cell, lon_cell] AS cell
    FROM air_once
    WHERE placed AND isfinite(value)
    GROUP BY lat_cell, lon_cell
    HAVING round(avg(value), 6) > 25
),
touching AS (
    SELECT a.cell, b.cell AS neighbour
    FROM cells a JOIN cells b ON abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) IN (0, 1, 1439)
),
reached(origin, cell) AS (
    SELECT cell, cell FROM cells
    UNION
    SELECT origin, neighbour FROM reached JOIN touching USING (cell)
)
SELECT lat_cell, lon_cell, mean_value, min(origin)[1] AS region_lat_cell, min(origin)[2] AS region_lon_cell,
       count(*) AS region_cells
FROM cells JOIN reached USING (cell)
GROUP BY lat_cell, lon_cell, mean_value
