-- uses: supplier_risk_score
WITH days AS (
    SELECT d.material_id, CAST(t.day AS DATE) AS day, sum(d.qty_ordered) AS units
    FROM (SELECT DISTINCT * FROM fact_supplier_delivery) d, generate_series(d.scheduled_date, d.actual_date - 1, INTERVAL 1 DAY) AS t(day)
    GROUP BY ALL
), worst AS (
    SELECT material_id, max(units) AS units, arg_min(day, (-units, day)) AS day, count(*) AS n FROM days GROUP BY material_id
)
SELECT m.material_id, m.supplier_id, s.supplier_risk_score, CAST(coalesce(w.units, 0) AS BIGINT) AS buffer_units,
       w.day AS peak_date, coalesce(w.n, 0) AS days_overdue
FROM dim_material m JOIN supplier_risk_score s USING (supplier_id) LEFT JOIN worst w USING (material_id)
WHERE s.supplier_risk_score >= 40 AND s.supplier_risk_score < 70
