-- A run starts at a short hour whose predecessor is not short, and is followed hour by hour around the week.
-- uses: gap_buckets gap_cells
WITH RECURSIVE short AS (
    SELECT h3_cell, day_of_week * 24 + hour_of_day AS slot, demand_trips, supply_demand_gap, undersupplied_buckets
    FROM gap_buckets JOIN gap_cells USING (h3_cell)
    WHERE supply_demand_gap < 0
),
runs AS (
    SELECT slot AS first_slot, * FROM short own
    WHERE (undersupplied_buckets = 168 AND slot = 0)
        OR NOT EXISTS (FROM short WHERE short.h3_cell = own.h3_cell AND (short.slot + 1) % 168 = own.slot)
    UNION ALL
    SELECT first_slot, short.* FROM runs
    JOIN short ON short.h3_cell = runs.h3_cell AND short.slot = (runs.slot + 1) % 168 AND short.slot != first_slot
)
SELECT
    h3_cell, first_slot // 24 AS start_day, first_slot % 24 AS start_hour, count(*)::INT AS window_hours,
    sum(demand_trips)::BIGINT AS demand_trips, -sum(supply_demand_gap)::BIGINT AS unmet_trips,
    unmet_trips * 18.5::DOUBLE AS window_loss_usd
FROM runs
GROUP BY h3_cell, first_slot
