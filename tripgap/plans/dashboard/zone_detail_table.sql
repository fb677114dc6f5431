-- uses: cells_with_roads
SELECT
    h3_cell, row_no, zone_name, borough, zone_status, total_demand_trips, total_supply_trips,
    ratio_text, unmet_text, road_segment_count, loss_text
FROM cells_with_roads
