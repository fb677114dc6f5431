-- uses: gap_buckets
SELECT
    h3_cell,
    sum(demand_trips)::BIGINT AS total_demand_trips,
    sum(supply_trips)::BIGINT AS total_supply_trips,
    count(*) AS active_time_buckets,
    count(*) FILTER (supply_demand_gap < 0) AS undersupplied_buckets
FROM gap_buckets
GROUP BY ALL
