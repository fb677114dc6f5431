WITH judged AS (
    SELECT
        *, strlen(payload) AS size_bytes,
        CASE
            WHEN coalesce(size_bytes, 0) < 500000 THEN 'TOO_SMALL'
            WHEN strlen(split_part(payload, '"FeatureCollection"', 1)) + 19 > 200 THEN 'NO_MARKER'
            WHEN try(json_type(payload, '$.features')) = 'ARRAY' THEN 'ACCEPTED'
            ELSE 'UNREADABLE'
        END AS verdict,
        if(verdict = 'ACCEPTED', payload, NULL) AS sound
    FROM zone_files
)
SELECT
    download_id, size_bytes, verdict,
    json_array_length(sound, '$.features')::INT AS feature_count,
    if(sound IS NULL, NULL, coalesce(array_to_string(list_sort(json_keys(sound, '$.features[0].properties')), ','), ''))
        AS property_keys,
    sound IS NOT NULL AND row_number() OVER (PARTITION BY verdict ORDER BY fetched_at DESC, download_id DESC) = 1
        AS is_current
FROM judged
