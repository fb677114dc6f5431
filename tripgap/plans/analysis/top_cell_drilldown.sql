-- uses: top_pickup_cells gap_buckets
SELECT
    h3_cell, day_of_week, hour_of_day, cell_rank, demand_trips, supply_trips, bucket_supply_demand_ratio,
    row_number() OVER (ORDER BY h3_cell, day_of_week, hour_of_day)::INT AS row_no
FROM gap_buckets
JOIN top_pickup_cells USING (h3_cell)
WHERE cell_rank <= 5
