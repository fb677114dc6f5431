-- uses: revenue_loss enriched_trips
SELECT
    h3_cell, zone_name, estimated_revenue_loss_usd AS flat_loss_usd, mean_fare,
    total_demand_trips * unmet_demand_rate * mean_fare AS local_loss_usd
FROM revenue_loss
JOIN (SELECT h3_pickup_res8 AS h3_cell, avg(fare_amount) AS mean_fare FROM enriched_trips GROUP BY ALL) USING (h3_cell)
WHERE zone_status = 'UNDERSUPPLIED'
