-- uses: indexed_places
SELECT node_id, h3_cell AS h3_res8, parent AS h3_parent_res7
FROM map_nodes
LEFT JOIN indexed_places ON kind = 'node' AND id = node_id
