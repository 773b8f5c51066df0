WITH cells AS (
    SELECT *
    FROM (SELECT scenario_id, COLUMNS(* EXCLUDE (scenario_id))::VARCHAR FROM scenario_defaults)
    UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (scenario_id))))
), changes AS (
    SELECT s.scenario_id, s.base_id, (count(*) FILTER (own.text IS DISTINCT FROM base.text))::INTEGER AS inputs_changed
    FROM scenarios s
    JOIN cells own ON own.scenario_id = s.scenario_id
    JOIN cells base ON base.scenario_id = s.base_id AND base.feature = own.feature
    GROUP BY ALL
)
SELECT c.*, own.risk_score_0_100, base.risk_score_0_100 AS base_risk_score,
    round(own.risk_score_0_100 - base.risk_score_0_100, 1) AS risk_change, own.risk_band, base.risk_band AS base_risk_band
FROM changes c
JOIN scenario_scores own ON own.scenario_id = c.scenario_id
JOIN scenario_scores base ON base.scenario_id = c.base_id
