SELECT launch_id, mission_success,
    count(*) OVER () / (count(DISTINCT mission_success) OVER () * count(*) OVER (PARTITION BY mission_success)) AS weight
FROM clean_launches
JOIN time_split USING (launch_id)
WHERE split = 'train'
