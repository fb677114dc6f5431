-- uses: tested_trips
SELECT
    count(*) AS raw_rows,
    count(*) FILTER (is_clean) AS clean_rows,
    count(*) FILTER (is_enriched) AS enriched_rows,
    raw_rows - clean_rows AS dropped_rows,
    100 * dropped_rows / nullif(raw_rows, 0) AS dropped_pct,
    clean_rows - enriched_rows AS unmapped_rows
FROM tested_trips
