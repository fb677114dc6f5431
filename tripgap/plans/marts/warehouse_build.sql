-- uses: model_data_tests demand_buckets supply_buckets revenue_loss temporal_patterns
SELECT
    model,
    if(model = 'staged_trips', 'view', 'table') AS stored_as,
    row_count,
    count(passed)::INT AS tests_run,
    (count(*) FILTER (NOT passed))::INT AS tests_failed
FROM (
    SELECT 'staged_trips' AS model, count(*) AS row_count FROM staged_trips
    UNION ALL SELECT 'demand_buckets', count(*) FROM demand_buckets
    UNION ALL SELECT 'supply_buckets', count(*) FROM supply_buckets
    UNION ALL SELECT 'gap_buckets', count(*) FROM gap_buckets
    UNION ALL SELECT 'gap_cells', count(*) FROM gap_cells
    UNION ALL SELECT 'named_cells', count(*) FROM named_cells
    UNION ALL SELECT 'revenue_loss', count(*) FROM revenue_loss
    UNION ALL SELECT 'temporal_patterns', count(*) FROM temporal_patterns
)
LEFT JOIN model_data_tests USING (model)
GROUP BY model, row_count
