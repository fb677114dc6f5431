-- uses: stream_hourly_gap
WITH short AS (
    SELECT *, lag(hour_start) OVER (PARTITION BY h3_cell ORDER BY hour_start) + INTERVAL 1 HOUR = hour_start AS goes_on
    FROM stream_hourly_gap
    WHERE supply_trips < demand_trips
)
SELECT
    h3_cell, alert_start, max(hour_start) + INTERVAL 1 HOUR AS alert_end, count(*)::INT AS alert_hours,
    sum(demand_trips - supply_trips)::BIGINT AS unmet_trips
FROM (
    SELECT *, max(if(goes_on, NULL, hour_start)) OVER (PARTITION BY h3_cell ORDER BY hour_start) AS alert_start
    FROM short
)
GROUP BY h3_cell, alert_start
HAVING alert_hours >= 3
