-- uses: tested_trips
SELECT
    pulocationid, dolocationid, count(*) AS trip_count,
    row_number() OVER (ORDER BY count(*) DESC, pulocationid, dolocationid)::INT AS pair_rank
FROM tested_trips
WHERE is_clean AND NOT is_enriched
GROUP BY pulocationid, dolocationid
QUALIFY pair_rank <= 10
