-- uses: oee_daily
WITH sources AS (
    SELECT CAST(date_trunc('month', run_date) AS DATE) AS month, plant_id, downtime_cost_usd AS down,
           0 AS short, scrap_cost_usd AS scrap, lost_production_revenue_usd AS lost
    FROM oee_daily
    UNION ALL
    SELECT CAST(date_trunc('month', s.date) AS DATE), l.plant_id, 0, s.cost_impact_usd, 0, 0
    FROM fact_material_shortage_downtime s LEFT JOIN dim_line l ON l.line_id = s.line_id
), plants AS (
    SELECT month, plant_id, COALESCE(SUM(down), 0) AS down, COALESCE(SUM(short), 0) AS short,
           COALESCE(SUM(scrap), 0) AS scrap, COALESCE(SUM(lost), 0) AS lost
    FROM sources GROUP BY month, plant_id
), levels AS (
    SELECT 'plant' AS level, * FROM plants
    UNION ALL
    SELECT 'company', month, NULL, SUM(down), SUM(short), SUM(scrap), SUM(lost) FROM plants GROUP BY month
    UNION ALL
    SELECT 'total', NULL, NULL, SUM(down), SUM(short), SUM(scrap), SUM(lost) FROM plants
)
SELECT level, month, plant_id, CAST(down AS DOUBLE) AS downtime_cost_usd, CAST(short AS DOUBLE) AS shortage_cost_usd,
       CAST(scrap AS DOUBLE) AS scrap_cost_usd, CAST(lost AS DOUBLE) AS lost_production_revenue_usd
FROM levels
