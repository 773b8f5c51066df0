SELECT launch_id, datum, status_mission,
    CASE WHEN launch_date IS NULL AND mission_success IS NULL THEN 'both'
        WHEN launch_date IS NULL THEN 'date' ELSE 'status' END AS reason
FROM parsed_launches
WHERE launch_date IS NULL OR mission_success IS NULL
