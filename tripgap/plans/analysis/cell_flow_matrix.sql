-- uses: enriched_trips
WITH flows AS (
    SELECT h3_pickup_res8 AS from_cell, h3_dropoff_res8 AS to_cell, count(*) AS trips, avg(duration_s) AS seconds
    FROM enriched_trips
    GROUP BY ALL
)
SELECT
    there.from_cell, there.to_cell, there.trips AS trip_count,
    coalesce(back.trips, 0) AS return_trips,
    trip_count - return_trips AS net_trips,
    there.trips / sum(there.trips) OVER (PARTITION BY there.from_cell) AS origin_share,
    there.seconds AS mean_duration_s
FROM flows there
LEFT JOIN flows back ON back.from_cell = there.to_cell AND back.to_cell = there.from_cell
