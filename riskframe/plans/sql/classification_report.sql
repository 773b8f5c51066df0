WITH predictions AS (
    SELECT model_name, outcome, unnest(['default', 'operating']) AS rule,
        unnest([p_success >= 0.5, 1 - p_success < 0.24])::INTEGER AS predicted
    FROM usable_forecasts
), classes AS (
    SELECT model_name, rule, line,
        coalesce(avg((outcome = class)::INTEGER) FILTER (predicted = class), 0) AS precision,
        coalesce(avg((predicted = class)::INTEGER) FILTER (outcome = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (outcome = class) AS support,
        avg((predicted = outcome)::INTEGER) AS accuracy
    FROM predictions, (VALUES (0, 'Failure'), (1, 'Success')) names(class, line)
    GROUP BY model_name, rule, line
)
SELECT * FROM classes
UNION ALL
SELECT model_name, rule, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, min(accuracy)
FROM classes
GROUP BY model_name, rule
UNION ALL
SELECT model_name, rule, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT, min(accuracy)
FROM classes
GROUP BY model_name, rule
