-- uses: cells_with_roads
SELECT
    zone_status, count(*) AS zone_count,
    (20 * sum(road_segment_count) + zone_count) // (2 * zone_count) / 10 AS avg_road_segments,
    min(road_segment_count) AS min_segments, max(road_segment_count) AS max_segments
FROM cells_with_roads
GROUP BY zone_status
