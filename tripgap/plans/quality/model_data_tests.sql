-- uses: staged_trips gap_cells
SELECT *, failing_rows = 0 AS passed
FROM (
    SELECT
        'staged_trips' AS model,
        unnest(['h3_pickup_res8', 'h3_dropoff_res8', 'day_of_week', 'hour_of_day', 'day_of_week']) AS column_name,
        unnest(['not_null', 'not_null', 'not_null', 'not_null', 'accepted_values']) AS test_name,
        count(*) AS checked_rows,
        unnest([
            count(*) - count(h3_pickup_res8),
            count(*) - count(h3_dropoff_res8),
            count(*) - count(day_of_week),
            count(*) - count(hour_of_day),
            count(*) FILTER (day_of_week NOT BETWEEN 0 AND 6)
        ]) AS failing_rows
    FROM staged_trips
    UNION ALL
    SELECT
        'gap_cells',
        unnest(['unmet_demand_rate', 'supply_demand_ratio', 'zone_status', 'unmet_demand_rate', 'supply_demand_ratio']),
        unnest(['not_null', 'not_null', 'accepted_values', 'in_range', 'in_range']),
        count(*),
        unnest([
            count(*) - count(unmet_demand_rate),
            count(*) - count(supply_demand_ratio),
            count(*) FILTER (zone_status NOT IN ('UNDERSUPPLIED', 'BALANCED', 'OVERSUPPLIED')),
            count(*) FILTER (unmet_demand_rate NOT BETWEEN 0 AND 1),
            count(*) FILTER (supply_demand_ratio < 0)
        ])
    FROM gap_cells
)
