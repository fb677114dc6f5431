-- Each segment is cut where it meets a zone's edges, and the middle of each piece is tested with a ray to the north.
-- uses: street_segments distinct_zones feature_edges
WITH edges AS (SELECT location_id, px, py, qx, qy FROM feature_edges JOIN distinct_zones USING (feature_pos)),
pairs AS (
    SELECT location_id, osm_id, highway, segment_no, x, y, dx, dy
    FROM street_segments
    JOIN (SELECT location_id, min(px) AS w, max(px) AS e, min(py) AS s, max(py) AS n FROM edges GROUP BY ALL)
        ON west <= e AND east >= w AND south <= n AND north >= s
),
cuts AS (
    SELECT *, unnest([0, 1])::DOUBLE AS t0 FROM pairs
    UNION
    SELECT pairs.*, ((px - x) * (qy - py) - (py - y) * (qx - px)) / (dx * (qy - py) - dy * (qx - px)) AS t
    FROM pairs JOIN edges USING (location_id)
    WHERE t BETWEEN 0 AND 1
        AND ((px - x) * dy - (py - y) * dx) / (dx * (qy - py) - dy * (qx - px)) BETWEEN -1e-9 AND 1 + 1e-9
),
pieces AS (
    SELECT
        *, lead(t0) OVER (PARTITION BY location_id, osm_id, segment_no ORDER BY t0) AS t1,
        x + dx * (t0 + t1) / 2 AS lng, y + dy * (t0 + t1) / 2 AS lat
    FROM cuts
),
kept AS (
    SELECT location_id, osm_id, highway, y, dx, dy, t0, t1
    FROM pieces JOIN edges USING (location_id)
    WHERE lng BETWEEN least(px, qx) AND greatest(px, qx)
    GROUP BY location_id, osm_id, highway, segment_no, y, dx, dy, t0, t1
    HAVING count(*) FILTER (lng < greatest(px, qx) AND lat < py + (qy - py) * (lng - px) / (qx - px)) % 2 = 1
        OR bool_or(
            lat BETWEEN least(py, qy) AND greatest(py, qy)
            AND abs((qx - px) * (lat - py) - (qy - py) * (lng - px)) < 1e-12 * (abs(qx - px) + abs(qy - py))
        )
    UNION ALL
    SELECT NULL, osm_id, highway, y, dx, dy, 0, 1 FROM street_segments
),
measured AS (
    SELECT osm_id, location_id, highway, sum(2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(dy * (t1 - t0)) / 2), 2)
        + cos(radians(y + dy * t0)) * cos(radians(y + dy * t1)) * pow(sin(radians(dx * (t1 - t0)) / 2), 2)
    ))) AS inside_m
    FROM kept
    GROUP BY ALL
)
SELECT part.*, part.inside_m / whole.inside_m AS inside_share
FROM measured part
JOIN measured whole USING (osm_id)
WHERE whole.location_id IS NULL AND part.location_id IS NOT NULL AND part.inside_m > 0.01
