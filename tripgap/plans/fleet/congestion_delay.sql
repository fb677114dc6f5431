-- uses: enriched_trips
WITH route_hours AS (
    SELECT
        pulocationid, dolocationid, h3_pickup_res8 AS h3_cell, hour_of_day,
        count(*) AS n, sum(trip_distance) AS miles, sum(duration_s)::DOUBLE AS secs
    FROM enriched_trips
    GROUP BY ALL
),
best AS (SELECT pulocationid, dolocationid, min(secs / miles) AS pace FROM route_hours WHERE n >= 10 GROUP BY ALL)
SELECT
    h3_cell, hour_of_day,
    sum(n)::BIGINT AS trip_count,
    3600 * sum(miles) / nullif(sum(secs), 0) AS mean_mph,
    sum(if(pace IS NULL, 0, n))::BIGINT AS compared_trips,
    sum(if(secs / miles > pace, secs - pace * miles, 0)) / 3600 AS delay_hours
FROM route_hours
LEFT JOIN best USING (pulocationid, dolocationid)
GROUP BY h3_cell, hour_of_day
