-- uses: tested_trips
SELECT
    file_month, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    passenger_count, trip_distance, fare_amount, total_amount, if(is_clean, 'unmapped', failed) AS reasons
FROM tested_trips
WHERE NOT is_enriched
