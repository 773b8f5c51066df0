SELECT launch_id, payload_capacity_kg,
    CASE WHEN payload_capacity_kg > 25000 THEN 'Heavy (25t+)' WHEN payload_capacity_kg > 10000 THEN 'Large (10-25t)'
        WHEN payload_capacity_kg > 3000 THEN 'Medium (3-10t)' WHEN payload_capacity_kg > 0 THEN 'Small (<3t)'
    END AS payload_class
FROM clean_launches
JOIN family_capacities USING (rocket_family)
