-- uses: gap_buckets enriched_trips
SELECT
    h3_cell, day_of_week, hour_of_day,
    coalesce(gap_buckets.demand_trips, 0) AS demand_trips,
    coalesce(supply_trips, 0) AS supply_at_pickup_time,
    coalesce(freed, 0) AS supply_at_dropoff_time,
    coalesce((supply_trips < gap_buckets.demand_trips) != (supply_at_dropoff_time < gap_buckets.demand_trips), false)
        AS shortage_differs
FROM gap_buckets
FULL JOIN (
    SELECT
        h3_dropoff_res8 AS h3_cell, (isodow(tpep_dropoff_datetime) - 1)::INT AS day_of_week,
        hour(tpep_dropoff_datetime)::INT AS hour_of_day, count(*) AS freed
    FROM enriched_trips
    GROUP BY ALL
) USING (h3_cell, day_of_week, hour_of_day)
