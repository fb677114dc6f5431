-- Shoelace sums per ring, taken from the ring's own south-west corner.
-- uses: feature_edges
WITH shifted AS (
    SELECT *, min(px) OVER ring AS x, min(py) OVER ring AS y, (px - x) * (qy - y) - (qx - x) * (py - y) AS twice
    FROM feature_edges
    WINDOW ring AS (PARTITION BY feature_pos, polygon_no, ring_no)
),
rings AS (
    SELECT
        feature_pos, abs(sum(twice)) / if(ring_no = 1, 2, -2) AS area,
        x + sum(twice * (px + qx - 2 * x)) / (3 * sum(twice)) AS lng,
        y + sum(twice * (py + qy - 2 * y)) / (3 * sum(twice)) AS lat
    FROM shifted
    GROUP BY feature_pos, polygon_no, ring_no, x, y
    HAVING area != 0
)
SELECT
    feature_pos, locationid, sum(lng * area) / sum(area) AS centroid_lng, sum(lat * area) / sum(area) AS centroid_lat,
    sum(area) AS area_deg2
FROM rings
JOIN zone_features USING (feature_pos)
GROUP BY ALL
HAVING area_deg2 > 0
