SELECT c.payload_class, count(*) AS launches, avg(mission_success) AS success_rate,
    row_number() OVER (ORDER BY min(payload_capacity_kg))::INTEGER AS rank
FROM clean_launches
JOIN payload_class c USING (launch_id)
WHERE c.payload_class IS NOT NULL
GROUP BY c.payload_class
