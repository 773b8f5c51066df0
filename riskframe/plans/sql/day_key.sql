SELECT launch_id, launch_date::DATE AS date FROM clean_launches
