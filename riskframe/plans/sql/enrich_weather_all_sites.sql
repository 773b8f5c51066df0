WITH located AS (
    SELECT launch_id, launch_date::DATE AS date, coalesce(
        site_key, regexp_replace(string_split(location, ',')[2], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS site_key
    FROM clean_launches
    JOIN match_facility USING (launch_id)
)
SELECT launch_id, site_key, action IS NOT NULL AS weather_available, wind_speed_max_kmh, temp_max_c, precipitation_mm
FROM located
LEFT JOIN upsert_weather_days USING (site_key, date)
