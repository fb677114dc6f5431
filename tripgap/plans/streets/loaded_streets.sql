-- uses: readable_lines
SELECT DISTINCT ON (osm_id) * FROM readable_lines ORDER BY row_pos
