-- uses: zone_cell_lookup
SELECT
    (SELECT count(*) FROM zone_features) AS feature_rows,
    (SELECT count(*) FROM feature_ids JOIN zone_centroids USING (feature_pos)) AS usable_rows,
    coalesce(sum(zones), 0)::BIGINT AS zone_count,
    count(*) AS cell_count,
    count(*) FILTER (zones > 1) AS shared_cells
FROM (SELECT count(*) AS zones FROM zone_cell_lookup GROUP BY h3_res8)
