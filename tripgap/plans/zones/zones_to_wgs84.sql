-- uses: file_features
SELECT
    download_id, feature_pos, locationid, zone_name, borough,
    coalesce(len(outline), 0)::INT AS polygon_count, coalesce(len(lngs), 0)::INT AS point_count,
    list_min(lngs) AS min_lng, list_min(lats) AS min_lat, list_max(lngs) AS max_lng, list_max(lats) AS max_lat
FROM (
    SELECT *, [p[1] FOR p IN flatten(flatten(outline))] AS lngs, [p[2] FOR p IN flatten(flatten(outline))] AS lats
    FROM file_features
)
