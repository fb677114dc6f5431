-- uses: feature_ids
SELECT *, count(*) OVER same_id AS copies, feature_pos = min(feature_pos) OVER same_id AS is_first
FROM feature_ids
WINDOW same_id AS (PARTITION BY location_id)
QUALIFY copies > 1
