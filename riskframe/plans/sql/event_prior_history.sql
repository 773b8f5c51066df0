WITH outcomes AS (
    SELECT event_id, user_id, ts, (event_type <> 'error')::INTEGER AS outcome
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
)
SELECT *, count(*) OVER own AS prior_events,
    coalesce(avg(outcome) OVER own, avg(outcome) OVER everyone, 0.9) AS prior_success_rate,
    (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY user_id))) // 86400000000 AS age_days
FROM outcomes
WINDOW
    everyone AS (ORDER BY ts RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
    own AS (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
