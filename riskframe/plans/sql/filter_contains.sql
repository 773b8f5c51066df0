SELECT launch_id, launch_date, rocket_family, mission_success
FROM clean_launches
WHERE contains(lower(rocket_family), 'pelgrave 9')
