SELECT launch_id, split,
    if(count(*) FILTER (split = 'train') OVER (PARTITION BY rocket_family) < 10, 'other', rocket_family)
        AS rocket_family_grouped,
    if(count(*) FILTER (split = 'train') OVER (PARTITION BY launch_site) < 10, 'other', launch_site) AS launch_site_grouped,
    if(count(*) FILTER (split = 'train') OVER (PARTITION BY country) < 10, 'other', country) AS country_grouped
FROM clean_launches
JOIN time_split USING (launch_id)
