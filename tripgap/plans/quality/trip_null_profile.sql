-- uses: raw_trips
SELECT
    file_month, column_name,
    count(*) AS row_count,
    count(*) - count(shown) AS null_count,
    count(*) FILTER (shown IN ('nan', '-nan') AND column_name != 'store_and_fwd_flag') AS nan_count,
    null_count = 0 AS passed
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_trips)
UNPIVOT INCLUDE NULLS (shown FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
GROUP BY file_month, column_name
