WITH pairs AS (
    SELECT unnest(['vehicle', 'site', 'country']) AS kind,
        unnest([t.vehicle_prior_flights, t.site_prior_flights, t.country_prior_flights]) AS flights,
        unnest([s.vehicle_prior_flights, s.site_prior_flights, s.country_prior_flights]) AS strict_flights,
        abs(unnest([t.vehicle_prior_success_rate - s.vehicle_prior_success_rate,
            t.site_prior_success_rate - s.site_prior_success_rate,
            t.country_prior_success_rate - s.country_prior_success_rate])) AS gap
    FROM track_records t
    JOIN strict_history s USING (launch_id)
)
SELECT kind, count(flights) AS launches, count(*) FILTER (flights = 0) AS cold_start_rows,
    count(*) FILTER (flights > strict_flights) AS same_time_rows, avg(gap) AS mean_abs_gap, max(gap) AS max_abs_gap
FROM (VALUES ('vehicle'), ('site'), ('country')) kinds(kind)
LEFT JOIN pairs USING (kind)
GROUP BY kind
