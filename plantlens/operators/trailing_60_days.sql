-- uses: oee_daily
WITH numbered AS (
    SELECT line_id, run_date, oee, units_produced, downtime_minutes,
           ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY run_date DESC) AS days_ago
    FROM oee_daily
)
SELECT line_id, run_date, CAST(days_ago AS BIGINT) AS days_ago, oee, units_produced, downtime_minutes
FROM numbered WHERE days_ago <= 60
