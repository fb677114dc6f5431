-- uses: top_pickup_cells enriched_trips
SELECT
    h3_cell, day_of_week, hour_of_day, cell_rank,
    count(*) AS demand_trips,
    count(*) FILTER (h3_dropoff_res8 = h3_cell) AS staying_trips,
    count(*) FILTER (h3_dropoff_res8 != h3_cell) AS leaving_trips
FROM enriched_trips
JOIN top_pickup_cells ON h3_cell = h3_pickup_res8
WHERE cell_rank <= 5
GROUP BY ALL
