-- uses: supplier_history_replay
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY supplier_id ORDER BY valid_from) AS INTEGER) AS version_no,
       valid_to IS NULL AS is_current
FROM supplier_history_replay
