-- uses: normalize_trips
SELECT DISTINCT * FROM normalize_trips
