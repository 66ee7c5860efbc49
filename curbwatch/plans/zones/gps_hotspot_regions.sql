-- uses: geo_rows
WITH RECURSIVE traffic AS (
    SELECT floor(lat * 500)::BIGINT AS cell_y, floor(lon * 500)::BIGINT AS cell_x, count(DISTINCT trip_id) AS trips
    FROM geo_rows
    WHERE trip_id IS NOT NULL AND located
    GROUP BY ALL
),
dense AS (
    SELECT *, row_number() OVER (ORDER BY cell_y, cell_x) AS cell
    FROM traffic
    WHERE trips >= 2 * (SELECT avg(trips) FROM traffic)
),
touching AS (
    SELECT a.cell, b.cell AS other
    FROM dense AS a
    JOIN dense AS b ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1 AND b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1
),
reached AS (
    SELECT cell, cell AS origin FROM dense
    UNION
    SELECT other, origin FROM reached JOIN touching USING (cell) WHERE origin < other
)
SELECT dense.cell_y, dense.cell_x, dense.trips, smallest.cell_y AS region_y, smallest.cell_x AS region_x,
    count(*) OVER (PARTITION BY region) AS region_cells
FROM dense
JOIN (SELECT cell, min(origin) AS region FROM reached GROUP BY cell) USING (cell)
JOIN dense AS smallest ON smallest.cell = region
