SELECT *
FROM (SELECT rocket_family, count(*) AS launches FROM clean_launches GROUP BY ALL)
JOIN family_capacities USING (rocket_family)
