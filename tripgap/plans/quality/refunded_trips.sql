-- The enriched trips that are matched, copy for copy, by a raw record with the opposite amounts.
-- uses: enriched_trips raw_trips
WITH cancelled AS (
    SELECT
        tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance,
        fare_amount, total_amount
    FROM enriched_trips
    INTERSECT ALL
    SELECT
        tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance,
        -fare_amount, -total_amount
    FROM raw_trips
)
SELECT h3_res8 AS h3_cell, count(*) AS refunded_trips, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS refunded_usd
FROM cancelled
JOIN zone_lookup ON location_id = pulocationid
GROUP BY ALL
