-- Walks are extended link by link for as long as that shortens the way to any node.
-- uses: street_nodes
WITH RECURSIVE stretches AS (
    SELECT hub_id, a, b, 2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(lat1 - lat0) / 2), 2)
        + cos(radians(lat0)) * cos(radians(lat1)) * pow(sin(radians(lng1 - lng0) / 2), 2)
    )) AS metres
    FROM (
        SELECT NULL, node_id, next_node.node_id, lng, lat, next_node.lng, next_node.lat FROM street_nodes
        UNION ALL
        SELECT NULL, next_node.node_id, node_id, lng, lat, next_node.lng, next_node.lat FROM street_nodes
        UNION ALL
        SELECT hub_id, NULL, node_id, hub.lng, hub.lat, node.lng, node.lat
        FROM transit_hubs hub
        JOIN street_nodes node ON node.lat BETWEEN hub.lat - 0.002 AND hub.lat + 0.002
        WHERE abs(hub.lng) <= 180 AND abs(hub.lat) <= 90
    ) ends (hub_id, a, b, lng0, lat0, lng1, lat1)
),
walks (hub_id, node_id, walk_m) USING KEY (hub_id, node_id) AS (
    SELECT hub_id, b, min(metres) FROM stretches WHERE hub_id IS NOT NULL AND metres <= 200 GROUP BY ALL
    UNION ALL
    SELECT walks.hub_id, b, min(walks.walk_m + metres)
    FROM walks
    JOIN stretches ON a = walks.node_id
    LEFT JOIN recurring.walks known ON known.hub_id = walks.hub_id AND known.node_id = b
    WHERE walks.walk_m + metres <= 800 AND walks.walk_m + metres < coalesce(known.walk_m, 801)
    GROUP BY ALL
)
SELECT * FROM walks
