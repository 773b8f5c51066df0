WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM usable_forecasts
    JOIN group_rare USING (launch_id)
    WINDOW rising AS (PARTITION BY model_name, rocket_family_grouped ORDER BY p_success)
)
SELECT model_name, rocket_family_grouped, count(*) AS forecasts, avg(outcome) AS success_rate,
    avg(p_success) AS mean_predicted_prob, avg((p_success - outcome) ** 2) AS brier_score,
    (avg(mean_rank) FILTER (outcome = 1) - (sum(outcome) + 1) / 2) / nullif(sum(1 - outcome), 0) AS roc_auc
FROM ranked
GROUP BY ALL
