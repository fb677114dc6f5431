-- uses: revenue_loss
SELECT
    h3_cell, zone_name, estimated_revenue_loss_usd, unmet_demand_rate,
    100 * estimated_revenue_loss_usd / total_revenue_loss_usd AS loss_share_pct
FROM revenue_loss
WHERE zone_status = 'UNDERSUPPLIED'
ORDER BY estimated_revenue_loss_usd DESC, h3_cell
LIMIT 1
