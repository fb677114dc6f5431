-- uses: gap_buckets
SELECT h3_cell, day_of_week, hour_of_day, supply_trips FROM gap_buckets WHERE supply_trips > 0
