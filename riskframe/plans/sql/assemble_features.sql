SELECT *, 1::DOUBLE AS value FROM one_hot
UNION ALL
SELECT launch_id, (place + (SELECT count(DISTINCT slot) FROM one_hot))::INTEGER, feature, coalesce(value, fill_value)
FROM numeric_cells
JOIN training_medians USING (feature)
WHERE coalesce(value, fill_value) <> 0
