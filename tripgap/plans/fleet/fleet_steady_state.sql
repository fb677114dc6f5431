-- The fleet is moved 200 times, after which less than 0.85^200 of its starting position is left.
-- uses: cell_flow_matrix cell_totals
WITH RECURSIVE demand AS (
    SELECT h3_cell, total_demand_trips / sum(total_demand_trips) OVER () AS demand_share FROM cell_totals
),
fleet AS (
    SELECT 0 AS moves, h3_cell, demand_share AS share FROM demand
    UNION ALL
    SELECT max(moves) OVER () + 1, h3_cell, followed + demand_share * (1 - sum(followed) OVER ())
    FROM (
        SELECT demand.h3_cell, demand_share, max(moves) AS moves,
            coalesce(sum(0.85 * share * origin_share), 0) AS followed
        FROM demand
        LEFT JOIN cell_flow_matrix ON to_cell = demand.h3_cell
        LEFT JOIN fleet ON fleet.h3_cell = from_cell
        GROUP BY ALL
    )
    QUALIFY max(moves) OVER () < 200
)
SELECT h3_cell, demand_share, share AS fleet_share FROM fleet JOIN demand USING (h3_cell) WHERE moves = 200
