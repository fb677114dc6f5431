-- Codes are turned into text before the two layouts meet, so that no long code is rounded to a double.
WITH codes AS (
    SELECT columns('(?i)^(vendorid|ratecodeid|payment_type|store_and_fwd_flag)$')::VARCHAR FROM trips_legacy
    UNION ALL BY NAME
    SELECT columns('(?i)^(vendorid|ratecodeid|payment_type|store_and_fwd_flag)$')::VARCHAR FROM trips
),
spelled AS (
    SELECT
        lower(name) AS column_name,
        CASE
            WHEN column_name = 'store_and_fwd_flag' THEN code
            WHEN try_cast(code AS DOUBLE) % 1 = 0 AND abs(try_cast(code AS HUGEINT)) < 1000000000000000000
                THEN if(code LIKE '%e%', code::DOUBLE::BIGINT, code::BIGINT)::VARCHAR
            ELSE 'other'
        END AS bad_value
    FROM codes UNPIVOT (code FOR name IN (vendorid, ratecodeid, payment_type, store_and_fwd_flag))
)
SELECT column_name, bad_value, count(*) AS row_count
FROM spelled
WHERE NOT regexp_full_match(
    bad_value, CASE column_name WHEN 'vendorid' THEN '[12]' WHEN 'store_and_fwd_flag' THEN '[YN]' ELSE '[1-6]' END
)
GROUP BY ALL
