SELECT 'all' AS split, * FROM dataset_profile WHERE launches > 0
UNION ALL
SELECT split, count(*), min(launch_date), max(launch_date), avg(mission_success),
    count(DISTINCT rocket_family), count(DISTINCT launch_site), count(DISTINCT country)
FROM clean_launches
JOIN time_split USING (launch_id, launch_date)
GROUP BY split
