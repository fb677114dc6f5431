-- Each street segment that touches a lookup cell, and the shares of its way between which it is inside.
-- Those are the first and last of its crossings with a side and of its own ends that lie inside.
-- uses: street_segments lookup_sides
WITH sides AS (
    SELECT
        h3_cell, osm_id, segment_no, x, y, dx, dy,
        ((px - x) * (qy - py) - (py - y) * (qx - px)) / (dx * (qy - py) - dy * (qx - px)) AS t,
        ((px - x) * dy - (py - y) * dx) / (dx * (qy - py) - dy * (qx - px)) AS u,
        (qx - px) * (y - py) - (qy - py) * (x - px) >= 0 AS start_left,
        (qx - px) * (y + dy - py) - (qy - py) * (x + dx - px) >= 0 AS end_left
    FROM street_segments
    JOIN lookup_sides ON lng BETWEEN west - 0.008 AND east + 0.008 AND lat BETWEEN south - 0.006 AND north + 0.006
)
SELECT
    h3_cell, osm_id, x, y, dx, dy,
    if(bool_and(start_left), 0, min(t) FILTER (t BETWEEN 0 AND 1 AND u BETWEEN 0 AND 1)) AS t0,
    if(bool_and(end_left), 1, max(t) FILTER (t BETWEEN 0 AND 1 AND u BETWEEN 0 AND 1)) AS t1
FROM sides
GROUP BY h3_cell, osm_id, segment_no, x, y, dx, dy
HAVING t0 IS NOT NULL
