-- uses: january_readings AS arriving, state_of_all_devices AS opening_state, loaded_counts
SELECT * FROM loaded_counts
