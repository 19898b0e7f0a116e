-- uses: punctual_readings AS arriving, decumulate
SELECT * FROM decumulate
