SELECT launch_id, status_mission, mission_success FROM parsed_launches
