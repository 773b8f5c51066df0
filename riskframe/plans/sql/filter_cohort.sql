WITH launches AS (SELECT * FROM enrich_weather JOIN clean_launches USING (launch_id))
SELECT 'with_weather' AS cohort, launch_id, mission_success, wind_speed_max_kmh FROM launches WHERE weather_available
UNION ALL
SELECT 'with_wind', launch_id, mission_success, wind_speed_max_kmh FROM launches WHERE wind_speed_max_kmh IS NOT NULL
UNION ALL
SELECT 'failures', launch_id, mission_success, wind_speed_max_kmh FROM launches WHERE mission_success = 0
