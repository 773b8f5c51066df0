SELECT site_key, date, chunk_start, wind_speed_max_kmh, temp_max_c, precipitation_mm
FROM scan_weather_archive
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_key, date ORDER BY chunk_start, file_name, record_no) = 1
