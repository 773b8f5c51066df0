SELECT launch_id, launch_date,
    lag(launch_id) OVER (ORDER BY launch_id) AS previous_launch_id,
    lag(launch_date) OVER (ORDER BY launch_id) AS previous_launch_date,
    date_sub('minute', launch_date, previous_launch_date) AS minutes_back
FROM clean_launches
QUALIFY launch_date < previous_launch_date
