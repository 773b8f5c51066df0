SELECT model_name, threshold, precision, recall, 2 * caught / (flagged + failures) AS f1,
    precision / nullif(failures / forecasts, 0) AS lift
FROM pr_curve
JOIN compare_models USING (model_name)
WHERE point_no > 0
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1
