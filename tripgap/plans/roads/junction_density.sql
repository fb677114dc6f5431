-- uses: street_nodes node_cell_index
WITH neighbours (node_id, arm) AS (
    SELECT node_id, next_node.node_id FROM street_nodes UNION SELECT next_node.node_id, node_id FROM street_nodes
)
SELECT
    h3_res8 AS h3_cell,
    count(*) FILTER (arms > 2) AS junctions,
    count(*) FILTER (arms = 1) AS dead_ends,
    avg(arms) FILTER (arms > 2) AS mean_junction_arms
FROM (SELECT node_id, count(*) AS arms FROM neighbours WHERE node_id != arm GROUP BY ALL)
JOIN node_cell_index USING (node_id)
WHERE arms != 2 AND h3_res8 IS NOT NULL
GROUP BY ALL
