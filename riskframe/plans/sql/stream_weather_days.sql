SELECT f.site_key, date, response_id, wind_speed_max_kmh, temp_max_c, precipitation_mm
FROM flatten_weather f
JOIN usable_responses USING (response_id)
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.site_key, date ORDER BY fetched_at, response_id, record_no) = 1
