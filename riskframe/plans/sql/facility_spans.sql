SELECT site_key, lat, lon, min(launch_date)::DATE AS first_launch_day, max(launch_date)::DATE AS last_launch_day
FROM clean_launches
JOIN top_launch_pads USING (launch_site)
GROUP BY ALL
