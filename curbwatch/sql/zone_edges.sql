-- The edges of the usable zones, each with its zone's bounding box.
SELECT *,
    min(y1) OVER outline AS south, max(y1) OVER outline AS north,
    min(x1) OVER outline AS west, max(x1) OVER outline AS east
FROM (
    SELECT zone_id, hazard, ring[corner].lon AS x1, ring[corner].lat AS y1,
        ring[if(corner = len(ring), 1, corner + 1)].lon AS x2, ring[if(corner = len(ring), 1, corner + 1)].lat AS y2
    FROM (SELECT *, generate_subscripts(ring, 1) AS corner FROM danger_zones)
)
WINDOW outline AS (PARTITION BY zone_id)
QUALIFY bool_and(coalesce(abs(y1) <= 90 AND abs(x1) <= 180 AND (y1 != 0 OR x1 != 0), false)) OVER outline
    AND count(DISTINCT (x1, y1)) OVER outline >= 3
