-- uses: trip_ends
SELECT
    h3_cell, date_trunc('hour', own_time) AS hour_start, sum(demand)::BIGINT AS demand_trips,
    sum(supply)::BIGINT AS supply_trips, sum(supply - demand)::BIGINT AS supply_demand_gap
FROM trip_ends
GROUP BY ALL
