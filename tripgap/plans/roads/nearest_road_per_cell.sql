-- uses: zone_grid_build street_segments
WITH flat AS (
    SELECT
        h3_index, osm_id, highway, cos(radians(h3_centroid_lat)) AS shrink,
        (x - h3_centroid_lng) * shrink AS e, y - h3_centroid_lat AS n, dx * shrink AS de, dy AS dn,
        greatest(0, least(1, -(e * de + n * dn) / (de * de + dn * dn))) AS t
    FROM zone_grid_build
    LEFT JOIN street_segments ON true
),
distances AS (
    SELECT
        h3_index, osm_id, highway, 6371008.8 * radians(sqrt(min(pow(e + t * de, 2) + pow(n + t * dn, 2)))) AS metres
    FROM flat
    GROUP BY ALL
)
SELECT h3_index, min(osm_id) AS osm_id, arg_min(highway, osm_id) AS highway, min(metres) AS distance_m
FROM (FROM distances QUALIFY metres IS NULL OR metres <= min(metres) OVER (PARTITION BY h3_index) + 0.001)
GROUP BY h3_index
