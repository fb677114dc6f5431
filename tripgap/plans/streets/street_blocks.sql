-- A block runs from one stop of a street to the next. Its stops are its ends, its shared nodes and its junctions.
-- uses: street_nodes way_directions
WITH arms AS (
    SELECT node_id AS node, next_node.node_id AS arm FROM street_nodes
    UNION
    SELECT next_node.node_id, node_id FROM street_nodes
),
stops AS (
    SELECT
        osm_id, (row_number() OVER along - 1)::INT AS block_no, node_id AS from_node, node_pos AS from_pos,
        lead(node_id) OVER along AS to_node, lead(node_pos) OVER along AS to_pos
    FROM street_nodes own
    WHERE next_node IS NULL
        OR node_pos = (SELECT min(node_pos) FROM street_nodes other WHERE other.osm_id = own.osm_id)
        OR EXISTS (FROM street_nodes other WHERE other.node_id = own.node_id AND other.osm_id != own.osm_id)
        OR (SELECT count(*) FROM arms WHERE node = own.node_id AND arm != node) > 2
    WINDOW along AS (PARTITION BY osm_id ORDER BY node_pos)
),
blocks AS (
    SELECT osm_id, block_no, from_node, to_node, sum(2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(next_node.lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(next_node.lat)) * pow(sin(radians(next_node.lng - lng) / 2), 2)
    ))) AS length_m
    FROM stops
    JOIN street_nodes USING (osm_id)
    WHERE node_pos >= from_pos AND node_pos < to_pos
    GROUP BY ALL
)
SELECT
    blocks.*,
    tags['highway'] AS highway,
    direction,
    CASE
        WHEN regexp_full_match(tags['maxspeed'], '[1-9][0-9]{0,2}') THEN tags['maxspeed']::DOUBLE
        WHEN regexp_full_match(tags['maxspeed'], '[1-9][0-9]{0,2} ?mph') THEN tags['maxspeed'][:-4]::DOUBLE * 1.609344
        ELSE 25 * 1.609344
    END AS limit_kmh,
    3.6 * length_m / limit_kmh AS drive_s
FROM blocks
JOIN map_ways USING (osm_id)
JOIN way_directions USING (osm_id)
