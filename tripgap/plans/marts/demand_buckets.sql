-- Means are rounded in whole millionths, so that no floating-point division decides a half.
-- uses: enriched_trips
SELECT
    h3_pickup_res8 AS h3_cell, day_of_week, hour_of_day, count(*) AS demand_trips,
    ((sum(fare_amount::DECIMAL(18, 6)) * 1000000)::HUGEINT + 5000 * count(*)) // (10000 * count(*)) / 100 AS avg_fare,
    ((sum(trip_distance::DECIMAL(18, 6)) * 1000000)::HUGEINT + 5000 * count(*)) // (10000 * count(*)) / 100
        AS avg_distance
FROM enriched_trips
GROUP BY ALL
