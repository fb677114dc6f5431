-- uses: street_nodes
SELECT highway, count(DISTINCT osm_id) AS street_count FROM street_nodes GROUP BY ALL
