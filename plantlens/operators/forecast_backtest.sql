-- uses: oee_daily
WITH months AS (
    SELECT DISTINCT last_day(CAST(day AS DATE)) AS month_end
    FROM (SELECT UNNEST(generate_series(MIN(run_date), MAX(run_date), INTERVAL 1 DAY)) AS day FROM oee_daily)
), known AS (
    SELECT m.month_end, d.line_id, d.run_date, d.oee, CAST(d.units_produced AS DOUBLE) AS units,
           CAST(ROW_NUMBER() OVER (PARTITION BY m.month_end, d.line_id ORDER BY d.run_date DESC) AS DOUBLE) AS days_ago
    FROM months m JOIN oee_daily d ON d.run_date <= m.month_end
), fits AS (
    SELECT month_end, line_id, MAX(run_date) AS newest,
           REGR_SLOPE(oee, days_ago) AS s1, REGR_INTERCEPT(oee, days_ago) AS i1,
           REGR_SLOPE(units, days_ago) AS s2, REGR_INTERCEPT(units, days_ago) AS i2
    FROM known WHERE days_ago <= 60 GROUP BY month_end, line_id HAVING COUNT(*) = 60
), compared AS (
    SELECT f.line_id, f.month_end, d.oee, d.units_produced,
           LEAST(1.0, GREATEST(0.0, i1 - s1 * (d.run_date - f.newest))) AS forecast_oee,
           GREATEST(0.0, i2 - s2 * (d.run_date - f.newest)) AS forecast_units
    FROM fits f JOIN oee_daily d
      ON d.line_id IS NOT DISTINCT FROM f.line_id AND d.run_date - f.newest BETWEEN 1 AND 30
    WHERE d.oee IS NOT NULL
)
SELECT line_id, month_end, COUNT(*) AS days_compared,
       AVG(oee) AS avg_actual_oee, AVG(forecast_oee) AS avg_forecast_oee,
       AVG(ABS(oee - forecast_oee)) AS oee_mae,
       AVG(ABS(units_produced - forecast_units)) AS throughput_mae
FROM compared GROUP BY line_id, month_end
