-- The capacity of every family in the raw log, flown or not.
SELECT rocket_family, count(pattern)::INTEGER AS patterns_matched, arg_min(pattern, priority) AS pattern,
    coalesce(arg_min(capacity_kg, priority), (SELECT trunc(median(capacity_kg)) FROM capacity_patterns))::INTEGER
        AS payload_capacity_kg,
    count(pattern) > 0 AS payload_capacity_known
FROM (SELECT DISTINCT rocket_family FROM parsed_launches)
LEFT JOIN capacity_patterns ON contains(lower(rocket_family), lower(pattern))
GROUP BY rocket_family
