-- The cell of each zone centroid and of each map node in the city box: the nearest centre on the projected face.
-- uses: distinct_zones city_cells
WITH places AS (
    SELECT 'zone' AS kind, location_id AS id, centroid_lng AS lng, centroid_lat AS lat FROM distinct_zones
    UNION ALL
    SELECT 'node', node_id, lng, lat FROM map_nodes WHERE lng BETWEEN -74.26 AND -73.70 AND lat BETWEEN 40.49 AND 40.92
),
projected AS (
    SELECT
        kind, id, 1.054751253523952054::DOUBLE AS face_lat, radians(lat) AS phi,
        radians(lng) + 1.347517358900396623::DOUBLE AS east,
        0.780213654393430055::DOUBLE
            - atan2(cos(phi) * sin(east), cos(face_lat) * sin(phi) - sin(face_lat) * cos(phi) * cos(east)) AS angle,
        tan(acos(sin(face_lat) * sin(phi) + cos(face_lat) * cos(phi) * cos(east))) * 2401 * 2 / (3 - sqrt(5)) AS radius,
        radius * cos(angle) AS x, radius * sin(angle) AS y
    FROM places
)
SELECT DISTINCT ON (kind, id) kind, id, h3_cell, parent
FROM (SELECT *, floor(y * 2 / sqrt(3)) + unnest([0, 1]) AS j FROM projected)
JOIN city_cells USING (j)
WHERE abs(i - j / 2 - x) <= 1
ORDER BY pow(i - j / 2 - x, 2) + pow(j * sqrt(3) / 2 - y, 2)
