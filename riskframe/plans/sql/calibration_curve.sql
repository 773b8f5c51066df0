-- An edge is below a score if the edge's upper neighbour is, or if it lies strictly before that score.
WITH sorted AS (
    SELECT model_name, list(p_success ORDER BY p_success) AS scores, count(*) - 1 AS last FROM usable_forecasts GROUP BY ALL
), edges AS (
    SELECT model_name, scores[last * k // 10 + 1] AS low, scores[(last * k + 9) // 10 + 1] AS high
    FROM sorted, range(1, 10) deciles(k)
), binned AS (
    SELECT *, (
        SELECT count(*) FROM edges e
        WHERE e.model_name = f.model_name AND (high < p_success OR (low < high AND high = p_success)))::INTEGER AS bin
    FROM usable_forecasts f
)
SELECT model_name, bin, count(*) AS forecasts, avg(p_success) AS mean_predicted_prob, avg(outcome) AS fraction_of_positives
FROM binned
GROUP BY ALL
