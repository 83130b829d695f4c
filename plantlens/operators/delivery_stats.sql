-- uses: stage_deliveries
SELECT supplier_id, COUNT(*) AS total_deliveries, AVG(1 - is_on_time) AS late_rate,
       STDDEV_SAMP(delay_days) AS delay_days_stddev
FROM stage_deliveries GROUP BY supplier_id
