-- uses: trip_ends
SELECT
    h3_cell, day_of_week, hour_of_day,
    sum(demand)::BIGINT AS demand_trips,
    sum(supply)::BIGINT AS supply_trips,
    supply_trips - demand_trips AS supply_demand_gap,
    supply_trips / nullif(demand_trips, 0) AS bucket_supply_demand_ratio,
    greatest(demand_trips - supply_trips, 0) / nullif(demand_trips, 0) AS bucket_unmet_demand_rate
FROM trip_ends
GROUP BY h3_cell, day_of_week, hour_of_day
