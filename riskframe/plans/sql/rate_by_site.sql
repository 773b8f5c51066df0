SELECT launch_site_grouped, row_number() OVER (ORDER BY count(*) DESC, launch_site_grouped)::INTEGER AS rank,
    count(*) AS launches, avg(mission_success) AS success_rate
FROM build_base_features
GROUP BY launch_site_grouped
HAVING count(*) >= 10
