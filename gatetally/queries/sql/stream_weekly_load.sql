-- uses: parse_readings AS arriving, decumulate
SELECT * FROM decumulate
