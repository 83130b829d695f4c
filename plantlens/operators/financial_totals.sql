-- uses: oee_daily
SELECT SUM(downtime_cost_usd) AS total_downtime_cost_usd,
       SUM(scrap_cost_usd) AS total_scrap_cost_usd,
       SUM(lost_production_revenue_usd) AS total_lost_revenue_usd,
       CAST(0.15 AS DOUBLE) * SUM(lost_production_revenue_usd) AS recoverable_capacity_usd
FROM oee_daily
