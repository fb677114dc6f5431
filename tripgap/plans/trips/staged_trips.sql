-- uses: enriched_trips
SELECT
    h3_pickup_res8, h3_dropoff_res8, day_of_week, hour_of_day,
    pulocationid AS pu_location_id, dolocationid AS do_location_id,
    trip_distance, fare_amount, tip_amount, total_amount,
    tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime
FROM enriched_trips
