SELECT * FROM parsed_launches WHERE launch_date IS NOT NULL AND mission_success IS NOT NULL
