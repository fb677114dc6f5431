-- uses: cell_rates
SELECT h3_cell, d AS pickups, row_number() OVER (ORDER BY d DESC, h3_cell)::INT AS cell_rank
FROM cell_rates
QUALIFY cell_rank <= 10
