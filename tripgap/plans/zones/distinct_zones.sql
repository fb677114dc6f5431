-- uses: feature_ids zone_centroids
SELECT DISTINCT ON (location_id) * FROM feature_ids JOIN zone_centroids USING (feature_pos) ORDER BY feature_pos
