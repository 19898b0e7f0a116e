-- uses: stored_state
SELECT * FROM stored_state LIMIT 0
