-- uses: trip_ends gap_cells
SELECT
    h3_cell,
    coalesce(sum(demand), 0)::BIGINT AS peak_demand,
    coalesce(sum(supply), 0)::BIGINT AS peak_supply,
    count(day) AS active_days,
    count(*) FILTER (supply < demand) AS short_days,
    peak_supply / nullif(peak_demand, 0) AS peak_ratio,
    short_days / nullif(active_days, 0) AS short_day_share
FROM gap_cells
LEFT JOIN (
    SELECT h3_cell, tpep_pickup_datetime::DATE AS day, sum(demand) AS demand, sum(supply) AS supply
    FROM trip_ends
    WHERE day_of_week <= 4 AND hour_of_day IN (7, 8, 9, 16, 17, 18, 19)
    GROUP BY ALL
) USING (h3_cell)
GROUP BY h3_cell
