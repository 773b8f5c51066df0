SELECT model_name, date_trunc('month', issued_at)::DATE AS month, count(*) AS forecasts,
    count(*) FILTER (outcome = 0) AS failures, count(*) FILTER (1 - p_success >= 0.24) AS flagged,
    count(*) FILTER (1 - p_success >= 0.24 AND outcome = 0) AS caught,
    avg(p_success) AS mean_predicted_prob, avg((p_success - outcome) ** 2) AS brier_score
FROM usable_forecasts
GROUP BY ALL
