SELECT m.machine_id, CAST(h.h AS INTEGER) AS outage_hours,
       CAST(h.h AS DOUBLE) * 60.0 / 480.0 * 350.0 * 40.0 AS lost_revenue_usd
FROM dim_machine m, range(0, 73, 4) AS h(h)
