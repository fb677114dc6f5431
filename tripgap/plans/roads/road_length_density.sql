-- A hexagon's area is that of the six triangles around its centre, which are flat to nine digits.
-- uses: cell_street_pieces lookup_sides
WITH lengths AS (
    SELECT h3_cell, sum(2 * 6371.0088 * asin(sqrt(
        pow(sin(radians(dy * (t1 - t0)) / 2), 2)
        + cos(radians(y + dy * t0)) * cos(radians(y + dy * t1)) * pow(sin(radians(dx * (t1 - t0)) / 2), 2)
    ))) AS km
    FROM cell_street_pieces
    GROUP BY ALL
),
triangles AS (
    SELECT
        h3_cell,
        list_transform(
            [[lng, lat], [px, py], [qx, qy]],
            lambda p: [
                cos(radians(p[2])) * cos(radians(p[1])), cos(radians(p[2])) * sin(radians(p[1])), sin(radians(p[2]))
            ]
        ) AS v,
        list_distance(v[1], v[2]) AS a, list_distance(v[2], v[3]) AS b, list_distance(v[3], v[1]) AS c
    FROM lookup_sides
)
SELECT
    h3_cell, coalesce(km, 0) AS road_km,
    sum(sqrt((a + b + c) * (b + c - a) * (a + c - b) * (a + b - c))) / 4 * pow(6371.0088, 2) AS area_km2,
    road_km / area_km2 AS km_per_km2
FROM triangles
LEFT JOIN lengths USING (h3_cell)
GROUP BY h3_cell, km
