SELECT scenario_id,
    CASE WHEN 1 - p >= 0.24 THEN 'Failure' WHEN p IS NOT NULL THEN 'Success' END AS operating_label,
    CASE WHEN p >= 0.5 THEN 'Success' WHEN p IS NOT NULL THEN 'Failure' END AS likelier_label
FROM scenario_scores
