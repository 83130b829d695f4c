SELECT supplier_id, lpi_score,
       CASE WHEN lpi_score IS NULL THEN NULL
            ELSE ROUND(LEAST(CAST(0.99 AS DOUBLE),
                             CAST(0.85 AS DOUBLE) * (CAST(0.6 AS DOUBLE) + CAST(0.4 AS DOUBLE) * lpi_score / 5.0)), 3)
       END AS expected_on_time_rate,
       on_time_delivery_rate AS recorded_on_time_rate
FROM dim_supplier
