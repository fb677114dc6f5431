-- uses: cells_with_roads loaded_streets
SELECT
    coalesce(avg(road_segment_count) FILTER (zone_status = 'UNDERSUPPLIED'), 0) AS avg_under,
    coalesce(avg(road_segment_count) FILTER (zone_status = 'OVERSUPPLIED'), 0) AS avg_over,
    round(5 * avg_under - 4 * avg_over, 9) >= 0 AS access_comparable,
    (SELECT count(*) FROM loaded_streets) AS streets_loaded,
    count(*) FILTER (road_segment_count > 0) AS cells_with_roads
FROM cells_with_roads
