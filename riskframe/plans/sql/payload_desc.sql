SELECT launch_id, payload_desc FROM parsed_launches
