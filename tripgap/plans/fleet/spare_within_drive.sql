-- Drives are extended backwards link by link for as long as that shortens the way from any node.
-- uses: street_nodes way_directions node_cell_index gap_cells cell_totals
WITH RECURSIVE links AS (
    SELECT node_id AS a, next_node.node_id AS b, direction, 2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(next_node.lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(next_node.lat)) * pow(sin(radians(next_node.lng - lng) / 2), 2)
    )) AS metres
    FROM street_nodes
    JOIN way_directions USING (osm_id)
),
lanes (origin, target, metres) AS (
    SELECT a, b, metres FROM links WHERE direction != 'backward'
    UNION ALL
    SELECT b, a, metres FROM links WHERE direction != 'forward'
),
drives (to_cell, node_id, drive_m) USING KEY (to_cell, node_id) AS (
    SELECT h3_cell, node_id, 0::DOUBLE
    FROM gap_cells
    JOIN node_cell_index ON h3_res8 = h3_cell
    WHERE zone_status = 'UNDERSUPPLIED'
    UNION ALL
    SELECT drives.to_cell, origin, min(drives.drive_m + metres)
    FROM drives
    JOIN lanes ON target = drives.node_id
    LEFT JOIN recurring.drives known ON known.to_cell = drives.to_cell AND known.node_id = origin
    WHERE drives.drive_m + metres <= 2000 AND drives.drive_m + metres < coalesce(known.drive_m, 2001)
    GROUP BY ALL
)
SELECT h3_cell AS from_cell, to_cell, total_supply_trips - total_demand_trips AS spare_vehicles, min(drive_m) AS drive_m
FROM drives
JOIN node_cell_index USING (node_id)
JOIN cell_totals ON h3_cell = h3_res8
WHERE spare_vehicles > 0
GROUP BY ALL
