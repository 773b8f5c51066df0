SELECT launch_id,
    if(count(*) OVER (PARTITION BY rocket_family) < 10, 'other', rocket_family) AS rocket_family_grouped,
    if(count(*) OVER (PARTITION BY launch_site) < 10, 'other', launch_site) AS launch_site_grouped,
    if(count(*) OVER (PARTITION BY country) < 10, 'other', country) AS country_grouped
FROM clean_launches
