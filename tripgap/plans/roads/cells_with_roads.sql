-- The priced cells with their road counts and their figures as display text.
-- uses: priced_cells cell_street_pieces
SELECT
    *,
    (SELECT count(DISTINCT osm_id)::INT FROM cell_street_pieces p WHERE p.h3_cell = c.h3_cell) AS road_segment_count,
    row_number() OVER (ORDER BY loss_cents DESC, h3_cell)::INT AS row_no,
    printf('%.2f', (ratio + 50) // 100 / 100) AS ratio_text,
    printf('%.1f%%', (unmet + 5) // 10 / 10) AS unmet_text,
    printf('$%,d', (loss_cents + 50) // 100) AS loss_text
FROM priced_cells c
