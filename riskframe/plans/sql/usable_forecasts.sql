SELECT DISTINCT * FROM forecasts WHERE outcome IN (0, 1) AND p_success BETWEEN 0 AND 1
