-- uses: oee_daily
WITH l AS (SELECT SUM(lost_production_revenue_usd) AS lost FROM oee_daily)
SELECT CAST(g.i AS DOUBLE) * 0.5 AS gain_pct,
       l.lost / 1.5 * (CAST(g.i AS DOUBLE) * 0.5) / 100.0 * 8.0 AS value_usd
FROM range(0, 11) AS g(i), l
