SELECT year, country, count(*) AS launches, sum(mission_success)::BIGINT AS successes, avg(mission_success) AS success_rate
FROM clean_launches
GROUP BY ALL
