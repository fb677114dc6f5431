-- uses: cells_with_roads
SELECT
    zone_status, len(counts) AS cell_count, q[1] AS q1_roads, q[2] AS median_roads, q[3] AS q3_roads,
    list_min(ordinary) AS whisker_low, list_max(ordinary) AS whisker_high, len(counts) - len(ordinary) AS outlier_cells
FROM (
    SELECT *, list_filter(counts, lambda n: n BETWEEN 2.5 * q[1] - 1.5 * q[3] AND 2.5 * q[3] - 1.5 * q[1]) AS ordinary
    FROM (
        SELECT zone_status, list(road_segment_count) AS counts,
            quantile_cont(road_segment_count, [0.25, 0.5, 0.75]) AS q
        FROM cells_with_roads
        GROUP BY ALL
    )
)
