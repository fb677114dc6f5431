-- uses: cells_with_roads
SELECT h3_cell, zone_name, zone_status, loss_cents / 100 AS estimated_revenue_loss_usd, road_segment_count
FROM cells_with_roads
