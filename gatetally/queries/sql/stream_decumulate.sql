-- uses: decumulate
SELECT * FROM decumulate
