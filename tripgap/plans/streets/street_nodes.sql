-- The nodes of the extracted streets. A node that stands where the one before it does is not a new point.
-- uses: drivable_ways
SELECT
    *,
    (lng, lat) IS DISTINCT FROM lag((lng, lat)) OVER (way ORDER BY node_pos) AS is_new_point,
    lead({'node_id': node_id, 'lng': lng, 'lat': lat}) OVER (way ORDER BY node_pos) AS next_node
FROM drivable_ways
JOIN way_nodes USING (osm_id)
LEFT JOIN map_nodes USING (node_id)
WINDOW way AS (PARTITION BY osm_id)
QUALIFY count(*) OVER way = count(lng) OVER way
    AND (min(lng) OVER way < max(lng) OVER way OR min(lat) OVER way < max(lat) OVER way)
    AND min(lng) OVER way <= -73.70 AND max(lng) OVER way >= -74.26
    AND min(lat) OVER way <= 40.92 AND max(lat) OVER way >= 40.49
