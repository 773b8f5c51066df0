SELECT kind, name, count(*) AS flights, avg(mission_success) AS success_rate,
    min(launch_date) AS first_launch, max(launch_date) AS last_launch,
    last(mission_success ORDER BY launch_date, launch_id) AS last_outcome
FROM clean_launches
UNPIVOT (name FOR kind IN (rocket_family AS 'vehicle', launch_site AS 'site', country))
GROUP BY kind, name
