-- uses: stage_deliveries
WITH observed AS (
    SELECT s.region, COUNT(*) AS deliveries, AVG(d.is_on_time) AS observed_on_time_rate
    FROM stage_deliveries d JOIN dim_supplier s ON d.supplier_id = s.supplier_id
    GROUP BY s.region
), expected AS (
    SELECT region, AVG(on_time_delivery_rate) AS expected_on_time_rate, AVG(lpi_score) AS avg_lpi_score
    FROM dim_supplier GROUP BY region
)
SELECT o.region, o.deliveries, o.observed_on_time_rate, e.expected_on_time_rate, e.avg_lpi_score
FROM observed o LEFT JOIN expected e ON o.region IS NOT DISTINCT FROM e.region
