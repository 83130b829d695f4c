-- uses: production_run_enriched
WITH cleaned AS (
    SELECT *, CASE WHEN s IS NULL THEN NULL
                   ELSE upper(substr(s, 1, 1)) || lower(substr(s, 2)) END AS shift_clean
    FROM (SELECT *, regexp_replace(shift, '^\s+|\s+$', '', 'g') AS s FROM production_run_enriched)
), sums AS (
    SELECT run_date, line_id, plant_id, shift_clean AS shift,
           CAST(SUM(planned_runtime_min) AS BIGINT) AS planned,
           CAST(SUM(actual_runtime_min) AS BIGINT) AS actual,
           CAST(SUM(downtime_minutes) AS BIGINT) AS down,
           CAST(SUM(units_produced) AS BIGINT) AS units,
           CAST(SUM(units_defective) AS BIGINT) AS defective,
           CAST(SUM(downtime_cost_usd) AS DOUBLE) AS cost,
           COUNT(*) AS n
    FROM cleaned
    GROUP BY run_date, line_id, plant_id, shift_clean
), ratios AS (
    SELECT *,
           CAST(actual AS DOUBLE) / NULLIF(CAST(planned AS DOUBLE), 0) AS a,
           LEAST(1.0, CAST(units AS DOUBLE) / NULLIF(CAST(350 * n AS DOUBLE), 0)) AS p,
           CAST(units - defective AS DOUBLE) / NULLIF(CAST(units AS DOUBLE), 0) AS q
    FROM sums
)
SELECT run_date, line_id, plant_id, shift,
       planned AS planned_runtime_min,
       down AS downtime_minutes,
       units AS units_produced,
       defective AS units_defective,
       ROUND(a, 4) AS availability,
       ROUND(p, 4) AS performance,
       ROUND(q, 4) AS quality,
       ROUND(a * p * q, 4) AS oee,
       cost AS downtime_cost_usd,
       ROUND(CAST(defective AS DOUBLE) * 22.0, 2) AS scrap_cost_usd,
       ROUND(CAST(down AS DOUBLE) / 480.0 * 350.0 * 40.0, 2) AS lost_production_revenue_usd
FROM ratios
