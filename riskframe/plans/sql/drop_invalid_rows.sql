SELECT launch_id, launch_date, mission_success FROM clean_launches
