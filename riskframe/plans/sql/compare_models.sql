-- The AUC comes from the rank sum of the successes, with tied scores sharing their mean rank.
WITH ranked AS (
    SELECT *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
        avg(outcome) OVER (PARTITION BY model_name ORDER BY p_success DESC) AS success_precision,
        avg(1 - outcome) OVER (PARTITION BY model_name ORDER BY 1 - p_success DESC) AS failure_precision
    FROM usable_forecasts
    WINDOW rising AS (PARTITION BY model_name ORDER BY p_success)
)
SELECT model_name, count(*) AS forecasts, count(*) FILTER (outcome = 0) AS failures,
    (avg(mean_rank) FILTER (outcome = 1) - (sum(outcome) + 1) / 2) / nullif(failures, 0) AS roc_auc,
    avg((p_success - outcome) ** 2) AS brier_score,
    coalesce(avg(success_precision) FILTER (outcome = 1), 0) AS ap_success,
    coalesce(avg(failure_precision) FILTER (outcome = 0), 0) AS ap_failure
FROM ranked
GROUP BY model_name
