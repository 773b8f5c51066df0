SELECT * FROM top_group_rates
UNION ALL
SELECT 'status', status_mission, rank, launches, NULL FROM status_counts
UNION ALL
SELECT section, period::VARCHAR, row_number() OVER (PARTITION BY section ORDER BY period)::INTEGER,
    count(*), avg(mission_success)
FROM (SELECT unnest(['year', 'decade']) AS section, unnest([year, decade]) AS period, * FROM clean_launches)
GROUP BY section, period
