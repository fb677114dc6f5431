-- The edges, from p to q, of every readable zone feature, in the direction in which they were published.
WITH outlines AS (
    SELECT feature_pos, try(CASE geom_json ->> 'type'
        WHEN 'Polygon' THEN [(geom_json -> 'coordinates')::DOUBLE[][][]]
        WHEN 'MultiPolygon' THEN (geom_json -> 'coordinates')::DOUBLE[][][][]
    END) AS outline
    FROM (SELECT feature_pos, if(json_valid(geom_json), geom_json, NULL) AS geom_json FROM zone_features)
),
rings AS (
    SELECT feature_pos, polygon_no, generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
    FROM (SELECT feature_pos, generate_subscripts(outline, 1) AS polygon_no, unnest(outline) AS polygon FROM outlines)
)
SELECT feature_pos, polygon_no, ring_no, p[1] AS px, p[2] AS py, q[1] AS qx, q[2] AS qy
FROM (SELECT * EXCLUDE (ring), unnest(ring) AS p, unnest(ring[2:] || ring[:1]) AS q FROM rings)
