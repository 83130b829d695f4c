-- uses: trailing_60_days
WITH fit AS (
    SELECT line_id,
           REGR_SLOPE(oee, CAST(days_ago AS DOUBLE)) AS s1,
           REGR_INTERCEPT(oee, CAST(days_ago AS DOUBLE)) AS i1,
           REGR_SLOPE(CAST(units_produced AS DOUBLE), CAST(days_ago AS DOUBLE)) AS s2,
           REGR_INTERCEPT(CAST(units_produced AS DOUBLE), CAST(days_ago AS DOUBLE)) AS i2,
           AVG(downtime_minutes) AS avg_downtime_minutes,
           MAX(run_date) AS last_actual_date,
           COUNT(*) AS n_points
    FROM trailing_60_days GROUP BY line_id
)
SELECT line_id,
       CASE WHEN isnan(s1) THEN NULL ELSE s1 END AS oee_slope,
       CASE WHEN isnan(i1) THEN NULL ELSE i1 END AS oee_intercept,
       CASE WHEN isnan(s2) THEN NULL ELSE s2 END AS throughput_slope,
       CASE WHEN isnan(i2) THEN NULL ELSE i2 END AS throughput_intercept,
       avg_downtime_minutes, last_actual_date, n_points
FROM fit
