WITH busiest AS (
    SELECT launch_site, count(*) AS launch_count, first(launch_id ORDER BY launch_date, launch_id) AS launch_id
    FROM clean_launches
    GROUP BY launch_site
    ORDER BY launch_count DESC, launch_site
    LIMIT 30
)
SELECT launch_site, row_number() OVER (ORDER BY launch_count DESC, launch_site)::INTEGER AS rank,
    site_key, lat, lon, launch_count
FROM busiest
JOIN match_facility USING (launch_id)
WHERE site_key IS NOT NULL
QUALIFY rank <= 10
