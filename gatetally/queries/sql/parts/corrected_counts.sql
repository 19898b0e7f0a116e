-- uses: corrected_folder AS folder_lines, stream_weekly_load
SELECT * FROM stream_weekly_load
