WITH inside AS (
    SELECT node_id FROM map_nodes WHERE lng BETWEEN -74.26 AND -73.70 AND lat BETWEEN 40.49 AND 40.92
),
kept AS (
    FROM way_nodes
    WHERE osm_id IN (SELECT osm_id FROM map_ways)
        AND osm_id IN (SELECT osm_id FROM way_nodes JOIN inside USING (node_id))
)
SELECT 'way' AS element, osm_id AS element_id, count(*) AS ref_count, bool_and(node_id IN (FROM inside)) AS all_inside
FROM kept
GROUP BY osm_id
UNION ALL
SELECT 'node', node_id, count(osm_id), node_id IN (FROM inside)
FROM map_nodes
LEFT JOIN kept USING (node_id)
WHERE osm_id IS NOT NULL OR node_id IN (FROM inside)
GROUP BY node_id
