-- uses: forecast_30day
WITH numbered AS (
    SELECT line_id, oee, ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY run_date DESC) AS rn FROM oee_daily
), actual AS (
    SELECT line_id, AVG(oee) AS actual_avg_oee_30d FROM numbered WHERE rn <= 30 GROUP BY line_id
), ahead AS (
    SELECT line_id, AVG(forecasted_oee) AS forecast_avg_oee_30d,
           SUM(GREATEST(0.0, 1050.0 - forecasted_throughput_units)) AS expected_lost_units
    FROM forecast_30day GROUP BY line_id
)
SELECT f.line_id, a.actual_avg_oee_30d, f.forecast_avg_oee_30d, f.expected_lost_units
FROM ahead f LEFT JOIN actual a ON f.line_id IS NOT DISTINCT FROM a.line_id
