SELECT model_name, avg((p_success - outcome) ** 2) AS brier_score, avg(outcome) * (1 - avg(outcome)) AS base_rate_brier_score
FROM usable_forecasts
GROUP BY model_name
