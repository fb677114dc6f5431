-- uses: cells_with_roads
SELECT
    h3_cell, row_no, zone_name, road_segment_count,
    (unmet + 5) // 10 / 10 AS unmet_pct, (loss_cents + 500000) // 1000000 / 100 AS loss_m
FROM cells_with_roads
WHERE zone_status = 'UNDERSUPPLIED'
