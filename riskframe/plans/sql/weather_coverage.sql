SELECT site_key, decade, count(*) AS launches,
    count(*) FILTER (weather_available) AS with_weather,
    count(wind_speed_max_kmh + temp_max_c + precipitation_mm) AS with_all_measures,
    with_weather / launches AS coverage
FROM enrich_weather
JOIN clean_launches USING (launch_id)
WHERE site_key IS NOT NULL
GROUP BY site_key, decade
