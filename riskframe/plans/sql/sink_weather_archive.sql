SELECT site_key, (year(date) // 10 * 10)::INTEGER AS decade, date, wind_speed_max_kmh, temp_max_c, precipitation_mm
FROM upsert_weather_days
