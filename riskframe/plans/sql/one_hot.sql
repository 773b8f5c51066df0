WITH cells AS (
    SELECT launch_id, split, unnest([1, 2, 3]) AS input_no, unnest(['rocket_family_grouped=' || rocket_family_grouped,
        'launch_site_grouped=' || launch_site_grouped, 'country_grouped=' || country_grouped]) AS slot_name
    FROM group_rare
    JOIN time_split USING (launch_id)
)
SELECT launch_id, (dense_rank() OVER (ORDER BY input_no, slot_name) - 1)::INTEGER AS slot, slot_name
FROM cells
WHERE slot_name IN (SELECT slot_name FROM cells WHERE split = 'train')
