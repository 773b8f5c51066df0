-- Launch-day weather of every raw row, flown or not.
SELECT launch_id, p.site_key, w.date IS NOT NULL AS weather_available, wind_speed_max_kmh, temp_max_c, precipitation_mm
FROM parsed_launches
LEFT JOIN top_launch_pads p USING (launch_site)
LEFT JOIN union_weather w ON w.site_key = p.site_key AND w.date = launch_date::DATE
