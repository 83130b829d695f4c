-- uses: stage_downtime
WITH cleaned AS (
    SELECT downtime_id, upper(regexp_replace(reason_code, '^\s+|\s+$', '', 'g')) AS code,
           duration_minutes, cost_impact_usd
    FROM stage_downtime
), rates AS (
    SELECT * FROM (VALUES ('TOOLING_CHANGEOVER', 45.0), ('MECHANICAL_THERMAL', 80.0),
                          ('ELECTRICAL_FAULT', 70.0), ('OVERLOAD_STOPPAGE', 60.0),
                          ('UNPLANNED_OTHER', 50.0), ('MATERIAL_SHORTAGE', 95.0)) AS v(code, rate)
)
SELECT c.downtime_id, c.code AS reason_code, c.duration_minutes,
       CAST(r.rate AS DOUBLE) AS rate_usd_per_min,
       CAST(c.duration_minutes AS DOUBLE) * CAST(r.rate AS DOUBLE) AS priced_cost_usd,
       c.cost_impact_usd AS recorded_cost_usd
FROM cleaned c JOIN rates r ON c.code = r.code
