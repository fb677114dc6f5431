-- uses: revenue_loss
SELECT
    h3_cell, zone_name, total_demand_trips, total_supply_trips, supply_demand_ratio, zone_status,
    estimated_revenue_loss_usd
FROM revenue_loss
