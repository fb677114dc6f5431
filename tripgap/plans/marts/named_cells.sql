-- uses: gap_cells
SELECT
    h3_cell, zone_name, borough, total_demand_trips, total_supply_trips, supply_demand_ratio, unmet_demand_rate,
    oversupply_ratio, zone_status, undersupply_frequency, active_time_buckets, gap_rank
FROM gap_cells
JOIN (SELECT DISTINCT ON (h3_res8) * FROM zone_lookup ORDER BY location_id) ON h3_res8 = h3_cell
