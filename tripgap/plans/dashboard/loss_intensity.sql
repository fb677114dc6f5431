-- uses: cells_with_roads
SELECT
    h3_cell, zone_name, borough, 4500 * loss_cents / greatest(max(loss_cents) OVER (), 1) AS elevation,
    loss_text, unmet_text, road_segment_count
FROM cells_with_roads
WHERE zone_status = 'UNDERSUPPLIED'
