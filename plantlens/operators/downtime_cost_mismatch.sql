-- uses: price_downtime
SELECT downtime_id, reason_code, duration_minutes, recorded_cost_usd, priced_cost_usd,
       recorded_cost_usd - priced_cost_usd AS difference_usd
FROM price_downtime
WHERE recorded_cost_usd IS NULL OR priced_cost_usd IS NULL
   OR abs(recorded_cost_usd - priced_cost_usd) > 0.005
