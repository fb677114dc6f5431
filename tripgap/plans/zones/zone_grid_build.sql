-- A centre is in a polygon if a ray from it to the north crosses the polygon's rings an odd number of times.
-- uses: file_features city_cells
WITH polygons AS (
    SELECT feature_pos, generate_subscripts(outline, 1) AS polygon_no, unnest(outline) AS polygon
    FROM file_features
    WHERE is_current
),
edges AS (
    SELECT feature_pos, polygon_no, unnest(ring) AS p, unnest(ring[2:] || ring[:1]) AS q
    FROM (SELECT feature_pos, polygon_no, unnest(polygon) AS ring FROM polygons)
),
inside AS (
    SELECT DISTINCT h3_cell, lat, lng, parent
    FROM city_cells
    JOIN edges ON least(p[1], q[1]) <= lng AND lng < greatest(p[1], q[1])
    WHERE lat < p[2] + (q[2] - p[2]) * (lng - p[1]) / (q[1] - p[1])
    GROUP BY h3_cell, lat, lng, parent, feature_pos, polygon_no
    HAVING count(*) % 2 = 1
)
SELECT
    h3_cell AS h3_index, lat AS h3_centroid_lat, lng AS h3_centroid_lng, 8::BIGINT AS h3_resolution,
    parent AS h3_parent_res7, count(*) OVER () BETWEEN 900 AND 1200 AS size_ok
FROM inside
