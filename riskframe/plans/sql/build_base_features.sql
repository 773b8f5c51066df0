SELECT launch_id, launch_date, year, decade, mission_success, g.* EXCLUDE (launch_id),
    payload_capacity_kg, payload_capacity_known, t.* EXCLUDE (launch_id)
FROM clean_launches
JOIN group_rare g USING (launch_id)
JOIN track_records t USING (launch_id)
JOIN family_capacities USING (rocket_family)
