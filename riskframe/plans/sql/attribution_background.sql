SELECT launch_id, rank, success_probability, avg(success_probability) OVER () AS base_value
FROM sample_n
JOIN score_batch USING (launch_id)
WHERE rank <= 50
