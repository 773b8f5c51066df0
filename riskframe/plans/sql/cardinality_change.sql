SELECT column_name, count(value) AS distinct_before, count(DISTINCT grouped) AS distinct_after,
    coalesce(sum(launches) FILTER (launches < 10), 0)::BIGINT AS rare_launches
FROM (VALUES ('rocket_family'), ('launch_site'), ('country')) names(column_name)
LEFT JOIN category_values USING (column_name)
GROUP BY column_name
