-- The readings that have a time and both counters.
SELECT *, 0 AS slot FROM readings WHERE ts IS NOT NULL AND entry_counter IS NOT NULL AND exit_counter IS NOT NULL
