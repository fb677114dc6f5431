-- The features of the accepted zone files, with outlines in degrees.
-- uses: zone_file_landing
WITH accepted AS MATERIALIZED (FROM zone_files JOIN zone_file_landing USING (download_id) WHERE verdict = 'ACCEPTED'),
listed AS (
    SELECT
        download_id, is_current, coalesce(payload ->> '$.crs.properties.name', 'CRS84') AS crs,
        unnest(range(feature_count)) AS feature_pos, unnest(json_extract(payload, '$.features[*]')) AS feature
    FROM accepted
)
SELECT
    download_id, is_current, feature_pos,
    feature ->> '$.properties.locationid' AS locationid,
    feature ->> '$.properties.zone' AS zone_name,
    feature ->> '$.properties.borough' AS borough,
    list_transform(
        CASE feature ->> '$.geometry.type'
            WHEN 'Polygon' THEN [(feature -> '$.geometry.coordinates')::DOUBLE[][][]]
            WHEN 'MultiPolygon' THEN (feature -> '$.geometry.coordinates')::DOUBLE[][][][]
        END,
        lambda polygon: list_transform(polygon, lambda ring: list_transform(
            ring,
            lambda p: if(crs LIKE '%3857', [degrees(p[1] / 6378137), degrees(2 * atan(exp(p[2] / 6378137))) - 90], p)
        ))
    ) AS outline
FROM listed
WHERE regexp_matches(crs, '(CRS84|4326|3857)$')
