-- Each cell's rates in whole ten-thousandths, rounded half up, and the cents that its shortfall would cost.
-- uses: cell_totals
SELECT
    *,
    total_demand_trips AS d,
    total_supply_trips AS s,
    (20000 * s + d) // (2 * d) AS ratio,
    (20000 * greatest(d - s, 0) + d) // (2 * d) AS unmet,
    (20000 * greatest(s - d, 0) + d) // (2 * d) AS excess,
    (20000 * undersupplied_buckets + active_time_buckets) // (2 * active_time_buckets) AS frequency,
    (d * unmet * 1850 + 5000) // 10000 AS cents
FROM cell_totals
WHERE total_demand_trips > 0
