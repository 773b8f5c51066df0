WITH listed AS (
    SELECT column_name AS name, grouped AS value, launches FROM category_values
    UNION ALL
    SELECT unnest(['rocket_family', 'launch_site', 'country']), 'other', 0
)
SELECT name || '_grouped' AS column_name, value,
    (row_number() OVER (PARTITION BY name ORDER BY sum(launches) = 0, value) - 1)::INTEGER AS code,
    sum(launches)::BIGINT AS launches
FROM listed
GROUP BY name, value
