-- uses: trip_ends
SELECT
    area_level, area_key, sum(demand)::BIGINT AS demand_trips, sum(supply)::BIGINT AS supply_trips,
    (20000 * supply_trips + demand_trips) // nullif(2 * demand_trips, 0) / 10000 AS supply_demand_ratio
FROM (
    SELECT
        unnest(['zone', 'borough', 'city']) AS area_level,
        unnest([location_id::VARCHAR, coalesce(borough, 'Unknown'), 'All']) AS area_key,
        demand, supply
    FROM trip_ends JOIN zone_lookup USING (location_id)
)
GROUP BY area_level, area_key
