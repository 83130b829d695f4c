-- uses: trend_fit
SELECT line_id,
       CAST(last_actual_date + CAST(h AS INTEGER) AS DATE) AS forecast_date,
       CAST(h AS BIGINT) AS days_into_future,
       ROUND(LEAST(1.0, GREATEST(0.0, oee_intercept + oee_slope * (-CAST(h AS DOUBLE)))), 4) AS forecasted_oee,
       ROUND(GREATEST(0.0, throughput_intercept + throughput_slope * (-CAST(h AS DOUBLE))), 0) AS forecasted_throughput_units,
       ROUND(avg_downtime_minutes, 1) AS expected_downtime_minutes
FROM trend_fit, range(1, 31) AS t(h)
