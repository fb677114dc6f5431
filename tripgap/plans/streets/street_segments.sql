-- The straight segments of the loaded streets, from (x, y) to (x + dx, y + dy).
-- uses: loaded_streets
SELECT
    osm_id, highway, segment_no, p[1] AS x, p[2] AS y, q[1] - p[1] AS dx, q[2] - p[2] AS dy,
    least(p[1], q[1]) AS west, greatest(p[1], q[1]) AS east, least(p[2], q[2]) AS south, greatest(p[2], q[2]) AS north
FROM (
    SELECT osm_id, highway, unnest(range(len(points) - 1)) AS segment_no,
        unnest(points[:-2]) AS p, unnest(points[2:]) AS q
    FROM loaded_streets
)
