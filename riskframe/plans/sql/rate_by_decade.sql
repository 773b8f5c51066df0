SELECT decade, count(*) AS launches, avg(mission_success) AS success_rate,
    row_number() OVER (ORDER BY decade)::INTEGER AS rank
FROM clean_launches
GROUP BY decade
HAVING count(*) >= 5
