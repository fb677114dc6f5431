-- uses: cell_totals city_cells
SELECT
    parent AS h3_parent_res7, child_cells, d AS total_demand_trips, s AS total_supply_trips,
    ratio / 10000 AS supply_demand_ratio,
    if(d >= 500, if(ratio BETWEEN 9000 AND 11000, 'BALANCED', if(s < d, 'UNDERSUPPLIED', 'OVERSUPPLIED')), NULL)
        AS zone_status
FROM (
    SELECT
        parent, count(*) AS child_cells, sum(total_demand_trips)::BIGINT AS d, sum(total_supply_trips)::BIGINT AS s,
        (20000 * s + d) // nullif(2 * d, 0) AS ratio
    FROM cell_totals JOIN city_cells USING (h3_cell)
    GROUP BY parent
)
