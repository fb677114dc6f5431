-- Every raw trip with the cleaning tests that it fails and the cells of its ends.
-- uses: raw_trips
SELECT
    raw_trips.*,
    date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS duration_s,
    concat_ws(
        ',',
        if(tpep_dropoff_datetime > tpep_pickup_datetime AND duration_s <= 10800, NULL, 'time'),
        if(pulocationid NOT IN (264, 265) AND dolocationid NOT IN (264, 265), NULL, 'location'),
        if(floor(passenger_count) BETWEEN 1 AND 8, NULL, 'passengers'),
        if(trip_distance BETWEEN 0.1 AND 100, NULL, 'distance'),
        if(fare_amount BETWEEN 2.5 AND 500, NULL, 'fare'),
        if(total_amount BETWEEN 2.5 AND 500, NULL, 'total')
    ) AS failed,
    origin.h3_res8 AS h3_pickup_res8,
    destination.h3_res8 AS h3_dropoff_res8,
    failed = '' AS is_clean,
    is_clean AND origin.h3_res8 IS NOT NULL AND destination.h3_res8 IS NOT NULL AS is_enriched
FROM raw_trips
LEFT JOIN zone_lookup origin ON origin.location_id = pulocationid
LEFT JOIN zone_lookup destination ON destination.location_id = dolocationid
