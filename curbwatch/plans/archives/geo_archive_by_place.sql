-- uses: geo_rows
SELECT * EXCLUDE (event_time, located, y, x),
    if(located, list_sum([(2 * (y >> b & 1) + (x >> b & 1)) << (2 * b) FOR b IN range(24)]), NULL)::BIGINT AS z_cell
FROM (
    SELECT *, floor(if(located, lat + 90, 0) * 4096)::BIGINT AS y, floor(if(located, lon + 180, 0) * 4096)::BIGINT AS x
    FROM geo_rows
)
