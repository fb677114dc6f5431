-- A centre is in a polygon if a ray from it to the north crosses the polygon's rings an odd number of times.
-- uses: revenue_loss city_cells
WITH polygons AS (
    SELECT borough_id, borough, generate_subscripts(outline, 1) AS polygon_no, unnest(outline) AS polygon
    FROM (SELECT *, try((geom_json -> 'coordinates')::DOUBLE[][][][]) AS outline FROM borough_shapes)
),
edges AS (
    SELECT borough_id, borough, polygon_no, unnest(ring) AS p, unnest(ring[2:] || ring[:1]) AS q
    FROM (SELECT *, unnest(polygon) AS ring FROM polygons)
),
inside AS (
    SELECT h3_cell, borough_id, edges.borough
    FROM (FROM city_cells SEMI JOIN revenue_loss USING (h3_cell))
    JOIN edges ON (p[1] > lng) != (q[1] > lng) AND lat < p[2] + (q[2] - p[2]) * (lng - p[1]) / (q[1] - p[1])
    GROUP BY h3_cell, borough_id, edges.borough, polygon_no
    HAVING count(*) % 2 = 1
)
SELECT
    h3_cell, zone_name, borough AS labelled_borough, spatial_borough,
    CASE WHEN spatial_borough IS NULL THEN 'UNMATCHED' WHEN spatial_borough = borough THEN 'MATCH' ELSE 'MISMATCH' END
        AS outcome,
    estimated_revenue_loss_usd
FROM revenue_loss
LEFT JOIN (SELECT h3_cell, arg_min(borough, borough_id) AS spatial_borough FROM inside GROUP BY ALL) USING (h3_cell)
