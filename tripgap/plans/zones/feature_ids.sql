-- The zone features that have a numeric id.
SELECT feature_pos, trim(locationid, ' ')::BIGINT AS location_id, zone_name, borough
FROM zone_features
WHERE regexp_full_match(trim(locationid, ' '), '[0-9]{1,18}')
