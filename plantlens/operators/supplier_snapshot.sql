-- uses: supplier_history_replay
SELECT * FROM supplier_history_replay
