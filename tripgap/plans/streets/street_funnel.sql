-- uses: drivable_ways street_nodes
WITH ways AS (
    SELECT
        osm_id, any_value(tags['highway']) AS highway, count(node_id) AS listed, count(lng) AS placed,
        count(DISTINCT (lng, lat)) AS places
    FROM map_ways
    LEFT JOIN way_nodes USING (osm_id)
    LEFT JOIN map_nodes USING (node_id)
    GROUP BY osm_id
),
accounted AS (
    SELECT
        highway,
        CASE
            WHEN osm_id IN (SELECT osm_id FROM street_nodes) THEN 'extracted'
            WHEN osm_id NOT IN (SELECT osm_id FROM drivable_ways) THEN 'not_drivable'
            WHEN listed = 0 THEN 'no_nodes'
            WHEN placed < listed THEN 'missing_node'
            WHEN places = 1 THEN 'single_point'
            ELSE 'outside_box'
        END AS outcome
    FROM ways
)
SELECT highway, outcome, count(*) AS way_count FROM accounted GROUP BY ALL
