SELECT section, label, row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, label)::INTEGER AS rank,
    count(*) AS launches, avg(mission_success) AS success_rate
FROM (SELECT unnest(['family', 'country']) AS section, unnest([rocket_family, country]) AS label, * FROM clean_launches)
GROUP BY section, label
QUALIFY rank <= if(section = 'family', 15, 10)
