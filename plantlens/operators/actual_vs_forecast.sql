-- uses: forecast_30day
WITH m AS (SELECT MAX(run_date) AS as_of FROM oee_daily)
SELECT line_id, run_date AS series_date, 'Actual' AS series_type, oee,
       CAST(units_produced AS DOUBLE) AS throughput_units
FROM oee_daily
UNION ALL
SELECT line_id, forecast_date, 'Forecast', forecasted_oee, forecasted_throughput_units
FROM forecast_30day, m WHERE forecast_date > m.as_of
