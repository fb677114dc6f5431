-- uses: clean_trips
WITH priced AS (SELECT *, floor(fare_amount * 100 + 0.5) AS cents FROM clean_trips),
routes AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips, quantile_disc(cents, [0.25, 0.5, 0.75]) AS q
    FROM priced
    GROUP BY ALL
)
SELECT
    tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, fare_amount, route_trips,
    q[2] / 100 AS median_fare,
    (q[3] + 3 * greatest(q[3] - q[1], 100)) / 100 AS fare_limit
FROM priced
JOIN routes USING (pulocationid, dolocationid)
WHERE route_trips >= 30 AND cents / 100 > fare_limit
