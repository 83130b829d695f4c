-- uses: supplier_history_replay
SELECT * FROM supplier_history_replay WHERE valid_to IS NULL
