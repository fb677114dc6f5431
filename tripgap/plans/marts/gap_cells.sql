-- uses: cell_rates
SELECT
    h3_cell, total_demand_trips, total_supply_trips,
    ratio / 10000 AS supply_demand_ratio,
    unmet / 10000 AS unmet_demand_rate,
    excess / 10000 AS oversupply_ratio,
    frequency / 10000 AS undersupply_frequency,
    active_time_buckets, undersupplied_buckets,
    if(ratio BETWEEN 9000 AND 11000, 'BALANCED', if(s < d, 'UNDERSUPPLIED', 'OVERSUPPLIED')) AS zone_status,
    (SELECT 1 + count(*) FROM cell_rates worse WHERE worse.d >= 500 AND (worse.unmet, worse.d) > (own.unmet, own.d))
        AS gap_rank
FROM cell_rates own
WHERE d >= 500
