-- uses: supplier_features
WITH b AS (
    SELECT MIN(late_rate) AS lo1, MAX(late_rate) AS hi1,
           MIN(delay_days_stddev) AS lo2, MAX(delay_days_stddev) AS hi2,
           MIN(critical_materials_sourced) AS lo3, MAX(critical_materials_sourced) AS hi3,
           MIN(total_shortage_cost_usd) AS lo4, MAX(total_shortage_cost_usd) AS hi4
    FROM supplier_features
)
SELECT supplier_id,
       CASE WHEN hi1 = lo1 THEN NULL ELSE (late_rate - lo1) / (hi1 - lo1) END AS late_rate_norm,
       CASE WHEN hi2 = lo2 THEN NULL ELSE (delay_days_stddev - lo2) / (hi2 - lo2) END AS variability_norm,
       CASE WHEN hi3 = lo3 THEN NULL ELSE (CAST(critical_materials_sourced AS DOUBLE) - lo3) / (hi3 - lo3) END AS dependency_norm,
       CASE WHEN hi4 = lo4 THEN NULL ELSE (total_shortage_cost_usd - lo4) / (hi4 - lo4) END AS impact_norm
FROM supplier_features, b
