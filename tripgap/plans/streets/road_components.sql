-- The smallest street id spreads from junction to junction until nothing changes.
-- uses: street_nodes
WITH RECURSIVE links AS (
    SELECT DISTINCT a.osm_id, b.osm_id AS other FROM street_nodes a JOIN street_nodes b USING (node_id)
),
spread (osm_id, component_id) USING KEY (osm_id) AS (
    SELECT DISTINCT osm_id, osm_id FROM street_nodes
    UNION ALL
    SELECT other, min(spread.component_id)
    FROM spread
    JOIN links USING (osm_id)
    JOIN recurring.spread known ON known.osm_id = other AND known.component_id > spread.component_id
    GROUP BY other
)
SELECT *, component_id = first(component_id) OVER (ORDER BY component_streets DESC, component_id) AS is_main
FROM (SELECT *, count(*) OVER (PARTITION BY component_id) AS component_streets FROM spread)
