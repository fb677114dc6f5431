-- uses: named_cells
WITH choices AS (
    SELECT 0 AS option_pos, 'All' AS borough_option
    UNION ALL
    SELECT row_number() OVER (ORDER BY borough)::INT, borough
    FROM named_cells WHERE borough IS NOT NULL GROUP BY borough
)
SELECT
    *,
    (
        SELECT count(*) FROM named_cells c
        WHERE c.zone_status = shown.zone_status AND (option_pos = 0 OR c.borough = borough_option)
    ) AS shown_cells,
    (SELECT count(*) FROM named_cells) AS total_cells
FROM (SELECT *, unnest(['UNDERSUPPLIED', 'BALANCED', 'OVERSUPPLIED']) AS zone_status FROM choices) shown
