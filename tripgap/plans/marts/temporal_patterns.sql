-- The query's median is approximate, but exact for as few cells as a city has.
-- uses: gap_buckets
SELECT
    day_of_week, hour_of_day,
    sum(demand_trips)::BIGINT AS total_demand_trips,
    sum(supply_trips)::BIGINT AS total_supply_trips,
    round(avg(bucket_supply_demand_ratio)::DECIMAL(30, 10), 4)::DOUBLE AS avg_supply_demand_ratio,
    quantile_disc(bucket_supply_demand_ratio, 0.5) AS median_supply_demand_ratio,
    count(*) FILTER (supply_demand_gap < 0) AS undersupplied_cell_count,
    count(*) AS active_cell_count,
    (20000 * undersupplied_cell_count + active_cell_count) // (2 * active_cell_count) / 10000 AS undersupply_cell_rate
FROM gap_buckets
WHERE bucket_supply_demand_ratio IS NOT NULL
GROUP BY day_of_week, hour_of_day
