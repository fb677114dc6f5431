-- uses: readable_lines
WITH versions AS (SELECT DISTINCT ON (osm_id, extract_date) * FROM readable_lines ORDER BY row_pos DESC),
compared AS (
    SELECT *, row_number() OVER dates > 1 AND lag(content) OVER dates IS DISTINCT FROM content AS changed
    FROM (SELECT *, {'class': highway, 'name': street_name, 'line': points} AS content FROM versions)
    WINDOW dates AS (PARTITION BY osm_id ORDER BY extract_date)
)
SELECT
    osm_id, row_pos, highway, street_name, len(points)::INT AS point_count,
    min(extract_date) OVER street AS first_extract, max(extract_date) OVER street AS last_extract,
    (sum(changed::INT) OVER street)::INT AS change_count
FROM compared
WINDOW street AS (PARTITION BY osm_id)
QUALIFY extract_date = last_extract
