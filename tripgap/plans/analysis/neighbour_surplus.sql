-- uses: gap_cells cell_totals cell_neighbours
SELECT
    h3_cell, total_demand_trips - total_supply_trips AS shortfall,
    coalesce(sum(surplus) FILTER (apart = 1), 0)::BIGINT AS adjacent_surplus,
    coalesce(sum(surplus), 0)::BIGINT AS nearby_surplus,
    least(nearby_surplus / shortfall, 1) AS coverable_share
FROM gap_cells
LEFT JOIN cell_neighbours USING (h3_cell)
LEFT JOIN (
    SELECT h3_cell AS neighbour, greatest(total_supply_trips - total_demand_trips, 0) AS surplus FROM cell_totals
) USING (neighbour)
WHERE zone_status = 'UNDERSUPPLIED'
GROUP BY h3_cell, total_demand_trips, total_supply_trips
