-- uses: supplier_history_replay
SELECT d.delivery_id, d.supplier_id, d.scheduled_date, d.delay_days, h.tier, h.on_time_delivery_rate,
       h.valid_from AS version_valid_from
FROM fact_supplier_delivery d
LEFT JOIN supplier_history_replay h
  ON d.supplier_id = h.supplier_id
 AND h.valid_from <= CAST(d.scheduled_date AS TIMESTAMP)
 AND (h.valid_to IS NULL OR CAST(d.scheduled_date AS TIMESTAMP) < h.valid_to)
