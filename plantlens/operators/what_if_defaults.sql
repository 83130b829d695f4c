-- uses: supplier_failure_impact, oee_gain_value
SELECT (SELECT MAX(impact_usd) FROM supplier_failure_impact WHERE severity_pct = 30) AS supplier_failure_usd,
       (SELECT MAX(value_usd) FROM oee_gain_value WHERE gain_pct = 2.0) AS oee_gain_usd,
       CAST(8 AS DOUBLE) * 60.0 / 480.0 * 350.0 * 40.0 AS outage_usd
