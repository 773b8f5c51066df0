SELECT (floor(wind_speed_max_kmh / 10) * 10)::INTEGER AS wind_from_kmh, count(*) AS launches,
    avg(mission_success) AS success_rate, avg(wind_speed_max_kmh) AS mean_wind_kmh
FROM enrich_weather
JOIN clean_launches USING (launch_id)
WHERE wind_speed_max_kmh IS NOT NULL
GROUP BY ALL
