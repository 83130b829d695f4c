SELECT supplier_id, CAST(date_trunc('month', scheduled_date) AS DATE) AS month, COUNT(*) AS deliveries,
       AVG(delay_days) AS avg_delay_days, STDDEV_SAMP(delay_days) AS delay_days_stddev
FROM fact_supplier_delivery
GROUP BY ALL
