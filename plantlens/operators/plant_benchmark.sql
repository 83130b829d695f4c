-- uses: oee_daily
WITH p AS (
    SELECT d.plant_id, pl.plant_name, AVG(d.oee) AS avg_oee
    FROM oee_daily d JOIN dim_plant pl ON d.plant_id = pl.plant_id
    WHERE d.oee IS NOT NULL GROUP BY d.plant_id, pl.plant_name
), c AS (
    SELECT AVG(avg_oee) AS company_avg_oee, MAX(avg_oee) AS best_plant_oee FROM p
)
SELECT p.plant_id, p.plant_name, p.avg_oee,
       CASE WHEN p.avg_oee >= 0.85 THEN 'Above Target' ELSE 'Below Target' END AS target_status,
       c.company_avg_oee, c.best_plant_oee
FROM p, c
