-- uses: latest_sheet_rows
SELECT * FROM stations ANTI JOIN latest_sheet_rows USING (ca, unit)
UNION ALL
SELECT station_id, latest_sheet_rows.* FROM stations JOIN latest_sheet_rows USING (ca, unit)
