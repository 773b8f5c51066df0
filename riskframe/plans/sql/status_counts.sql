SELECT status_mission, count(*) AS launches, row_number() OVER (ORDER BY count(*) DESC, status_mission)::INTEGER AS rank
FROM raw_launches
WHERE status_mission IS NOT NULL
GROUP BY status_mission
