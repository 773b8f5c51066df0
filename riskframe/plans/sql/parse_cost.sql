SELECT launch_id, rocket, cost_musd FROM parsed_launches
