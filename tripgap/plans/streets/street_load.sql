-- uses: loaded_streets
SELECT
    osm_id, row_pos, highway, street_name, count(*)::INT AS point_count,
    min(p[1]) AS min_lng, min(p[2]) AS min_lat, max(p[1]) AS max_lng, max(p[2]) AS max_lat
FROM (SELECT *, unnest(points) AS p FROM loaded_streets)
GROUP BY ALL
