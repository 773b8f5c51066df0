-- Adds the stored model's probability p to rows_to_score, whose rows are identified by row_key.
WITH inputs AS (
    SELECT row_key, feature, text, feature LIKE '%grouped' AS is_category,
        nullif(CASE text WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE try_cast(text AS DOUBLE) END, 'NaN'::DOUBLE) AS number
    FROM (SELECT row_key, COLUMNS('grouped|^payload_cap|_prior_|age_days|^decade|^weather|_max_|_mm')::VARCHAR FROM rows_to_score)
    UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (row_key))))
), failed AS (
    SELECT row_key, leaf_id
    FROM inputs
    JOIN (SELECT leaf_id, unnest(tests, recursive := true) FROM model_leaves) USING (feature)
    WHERE CASE
        WHEN if(is_category, text IS NULL, number IS NULL) THEN if_null
        WHEN is_category THEN CASE op WHEN '=' THEN text = category WHEN '!=' THEN text <> category END
        ELSE CASE op WHEN '<=' THEN number <= threshold WHEN '>' THEN number > threshold END
    END IS NOT TRUE
), members AS (
    SELECT row_key, member_no, avg(leaf_value) AS raw
    FROM (SELECT row_key, leaf_id, member_no, leaf_value FROM rows_to_score, model_leaves)
    ANTI JOIN failed USING (row_key, leaf_id)
    GROUP BY ALL
), mapped AS (
    SELECT row_key, raw,
        max(knot_x) FILTER (knot_x <= raw) AS x0, arg_max(knot_y, knot_x) FILTER (knot_x <= raw) AS y0,
        min(knot_x) FILTER (knot_x > raw) AS x1, arg_min(knot_y, knot_x) FILTER (knot_x > raw) AS y1
    FROM members
    JOIN model_knots USING (member_no)
    GROUP BY row_key, member_no, raw
)
SELECT *, round_even((1 - p) * 100 * 10, 0) / 10 AS risk_score_0_100,
    CASE WHEN risk_score_0_100 >= 50 THEN 'Critical' WHEN risk_score_0_100 >= 25 THEN 'High'
        WHEN risk_score_0_100 >= 10 THEN 'Moderate' WHEN risk_score_0_100 < 10 THEN 'Low' END AS risk_band
FROM rows_to_score
LEFT JOIN (SELECT row_key, avg(coalesce(y0 + (y1 - y0) * (raw - x0) / (x1 - x0), y0, y1)) AS p FROM mapped GROUP BY ALL)
    USING (row_key)
