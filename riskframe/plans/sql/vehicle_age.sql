SELECT launch_id, rocket_family, vehicle_age_days FROM clean_launches JOIN track_records USING (launch_id)
